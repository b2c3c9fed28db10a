SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
