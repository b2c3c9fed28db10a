"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Tasks split blocks of documents into words (pre-tokens). Each block stores a *layout*, the dictionary index of the
   word at every position, and hash-partitions its distinct words into buckets.
2. Each bucket's task encodes its words, caches the results, and emits the token ids keyed by source block.
3. The encoded words are joined to the layouts, and the documents are reassembled by position.

This avoids skew: even a word that makes up a third of the corpus is shuffled only once per block. The words of each
(block, bucket) pair are packed into one compressed row, since a row per word would shuffle several times the size of
the corpus.
"""

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64, xxh32_intdigest

from tillfare.functions.sql import quoted
from tillfare.llm.blocks import (
    split_into_blocks,
    lengths_to_offsets,
    release_arrow_memory,
    limit_arrow_batch_size,
    sanitize_text,
)
from tillfare.llm.pretokens import SPLIT_PATTERN, split_words
from tillfare.session import get_shuffle_partitions

MAX_VOCABULARY_BYTES = 32 << 20

# "route" is the partition key: the block id (never negative) for layout rows, and -1 - bucket for word rows.
_PARTS_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "block": pa.int64(),
        "lengths": pa.binary(),
        "values": pa.binary(),
        "buckets": pa.binary(),
        "documents": pa.list_(pa.int64()),
    }
)
_ENCODED_WORDS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "lengths": pa.binary(),
        "values": pa.binary(),
    }
)
_ENCODED_DOCUMENTS_SCHEMA = pa.schema(
    {"id": pa.int64(), "token_ids": pa.list_(pa.int32())}
)
_ROW_OVERHEAD_BYTES = 64
_WORD_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one base64 token and rank per line. Its size is capped as every task gets a copy."""
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} is not byte-level: some bytes have no token")
        return cls(ranks, pattern)


def _compress_ints(values) -> bytes:
    """Compress integers below 2**32. Bytes are first grouped by significance (byte shuffle) to compress better."""
    return zstandard.compress(
        np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .ravel()
    )


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of the word at each position, and the word count per text."""
    word_counts, encoded = [], []
    for text_chunk in split_into_blocks(texts, pc.binary_length(texts), 1 << 20):
        words = split_words(text_chunk, pattern)
        word_counts.append(words.value_lengths())
        encoded.append(words.flatten().cast(pa.large_binary()).dictionary_encode())
    unified = pa.chunked_array(encoded).unify_dictionaries().chunks
    word_indices = np.concatenate([chunk.indices for chunk in unified]).view(np.uint32)
    return (
        unified[0].dictionary.to_numpy(zero_copy_only=False),
        word_indices,
        np.concatenate(word_counts),
    )


def _pretokenize_block(
    block_number: int,
    doc_ids: list[int | None],
    texts: list[str],
    pattern: str,
    buckets: int,
) -> pa.RecordBatch:
    words, word_indices, word_counts = _dictionary_encode_words(
        pa.array(texts, pa.large_string()), pattern
    )
    release_arrow_memory()
    bucket_ids = np.fromiter(map(xxh32_intdigest, words), np.uint32) % buckets
    layout = {
        "lengths": _compress_ints(word_counts),
        "values": _compress_ints(word_indices),
        "buckets": _compress_ints(bucket_ids),
        "documents": doc_ids,
    }
    # Derive the block id from a content hash so that it is stable across task retries.
    content_hash = xxh3_64(
        repr((block_number, doc_ids)).encode()
        + layout["lengths"]
        + layout["values"]
        + b"".join(words)
    )
    block_id = content_hash.intdigest() >> 1

    parts = [{"route": block_id, "block": block_id, **layout}]
    bucket_order = np.argsort(bucket_ids, kind="stable")
    used_buckets, bucket_starts = np.unique(bucket_ids[bucket_order], return_index=True)
    for bucket, bucket_words in zip(
        used_buckets.tolist(), np.split(words[bucket_order], bucket_starts[1:])
    ):
        lengths = _compress_ints(list(map(len, bucket_words)))
        compressed_words = zstandard.compress(b"".join(bucket_words))
        parts.append(
            {
                "route": -1 - bucket,
                "block": block_id,
                "lengths": lengths,
                "values": compressed_words,
            }
        )
    return pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)


def _pretokenize_batches(
    pattern: str, buckets: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    texts = []
    buffer_size = 0
    block_numbers = None
    for batch in batches:
        for partition_id, doc_id, text in zip(*batch.columns):
            block_numbers = block_numbers or count(partition_id.as_py() << 32)
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py())
            buffer_size += len(texts[-1]) + _ROW_OVERHEAD_BYTES
            if buffer_size >= block_bytes:
                yield _pretokenize_block(
                    next(block_numbers), doc_ids, texts, pattern, buckets
                )
                doc_ids, texts, buffer_size = [], [], 0
    if doc_ids:
        yield _pretokenize_block(next(block_numbers), doc_ids, texts, pattern, buckets)


class _WordEncodingCache(dict):
    """Per-task cache mapping each word to its token ids, four bytes per id. Words are encoded on a cache miss.

    A dict cannot spill to disk, so no entries are added beyond ``max_bytes``. Frequent words are cached by then.
    """

    def __init__(self, ranks: dict[bytes, int], max_bytes: int):
        word_encoder = tiktoken.Encoding(
            "words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = word_encoder.encode_ordinary
        self._room = max_bytes

    def __missing__(self, word: bytes) -> bytes:
        token_ids = np.array(self._merge(word.decode()), "<u4").tobytes()
        if (
            entry_size := _WORD_OVERHEAD_BYTES + len(word) + len(token_ids)
        ) <= self._room:
            self[word] = token_ids
            self._room -= entry_size
        return token_ids


def _encode_words(
    ranks: dict[bytes, int], word_table_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_arrow_memory()
    cache = _WordEncodingCache(ranks, word_table_bytes)

    def encode_part(part: dict) -> dict:
        word_bytes = zstandard.decompress(part["values"])
        offsets = lengths_to_offsets(_decompress_ints(part["lengths"])).tolist()
        token_ids = [
            cache[word_bytes[start:end]] for start, end in zip(offsets, offsets[1:])
        ]
        lengths = np.fromiter(map(len, token_ids), np.uint32) // 4
        values = np.frombuffer(b"".join(token_ids), "<u4")
        return {
            "block": part["block"],
            "bucket": -1 - part["route"],
            "lengths": _compress_ints(lengths),
            "values": _compress_ints(values),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(encode_part, batch.to_pylist())), _ENCODED_WORDS_SCHEMA
        )


def _reassemble_documents(layouts: pa.Table, encoded_words: pa.Table) -> pa.Table:
    release_arrow_memory()
    [layout] = layouts.to_pylist()
    encoded_words = encoded_words.sort_by("bucket")
    lengths, token_ids = (
        np.concatenate(
            [
                np.empty(0, np.uint32),
                *map(_decompress_ints, encoded_words[name].to_pylist()),
            ]
        )
        for name in ("lengths", "values")
    )
    bucket_ids = _decompress_ints(layout["buckets"])
    if len(bucket_ids) != len(lengths):
        raise RuntimeError("The documents changed while they were being encoded")
    inverse_bucket_order = np.argsort(np.argsort(bucket_ids, kind="stable")).astype(
        np.int32
    )
    word_tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), token_ids.view(np.int32)
    )
    ordered_tokens = word_tokens.take(
        inverse_bucket_order[_decompress_ints(layout["values"])]
    )
    document_offsets = ordered_tokens.offsets.take(
        lengths_to_offsets(_decompress_ints(layout["lengths"]))
    )
    return pa.table(
        [
            layout["documents"],
            pa.ListArray.from_arrays(document_offsets, ordered_tokens.values),
        ],
        schema=_ENCODED_DOCUMENTS_SCHEMA,
    )


def _filter_after_shuffle(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows while preventing predicate pushdown below the shuffle, so all consumers reuse the same exchange."""
    return df.where(f"IF(spark_partition_id() >= 0, {condition}, false)")


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
    word_table_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each row and return its integer id and ``token_ids``. Other columns are ignored, regardless of name.

    Special tokens are not supported and are encoded as ordinary text. Null and empty texts produce no tokens, and
    long texts are never truncated. The id is only passed through, so rows with null ids and duplicate rows are
    preserved. Empty input returns an empty DataFrame.

    Words are hashed into one bucket per shuffle partition. Each task caches up to ``word_table_bytes`` of encoded
    words; words that do not fit are encoded once per block that contains them, with the same result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    texts = documents.select(
        col(quoted(id_col)).cast("long").alias("id"),
        sanitize_text(text_col).alias("text"),
    )
    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("id", "text").select(
        spark_partition_id().alias("task"), "id", "text"
    )
    pretokenize = partial(
        _pretokenize_batches, vocabulary.pattern, num_partitions, block_bytes
    )
    parts = sorted_texts.mapInArrow(
        pretokenize, from_arrow_schema(_PARTS_SCHEMA)
    ).repartition(num_partitions, "route")

    words = _filter_after_shuffle(parts, "route < 0")
    layouts = _filter_after_shuffle(parts, "route >= 0")
    encoded_words = words.mapInArrow(
        partial(_encode_words, vocabulary.ranks, word_table_bytes),
        from_arrow_schema(_ENCODED_WORDS_SCHEMA),
    )
    cogrouped = layouts.groupBy("route").cogroup(encoded_words.groupBy("block"))
    return cogrouped.applyInArrow(
        _reassemble_documents, from_arrow_schema(_ENCODED_DOCUMENTS_SCHEMA)
    ).withColumnRenamed("id", id_col)


def token_byte_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return a lookup table of ``token_id`` to ``bytes`` for all ids up to the maximum. Unused ids have null bytes."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    token_ids = range(max(tokens_by_id) + 1)
    return spark.createDataFrame(
        pa.table(
            {
                "token_id": token_ids,
                "bytes": pa.array(map(tokens_by_id.get, token_ids), pa.binary()),
            }
        )
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to bytes in ``output_col``, replacing any existing column of that name.

    The lookup is map-side: every task receives the token table as an array indexed by id, which preserves token order
    and avoids a shuffle. An empty list decodes to empty bytes. The result is null if the list is null, or contains a
    null or an out-of-vocabulary id.
    """
    tokens = token_byte_table(encoded.sparkSession, vocabulary).coalesce(1)
    lookup_array = tokens.selectExpr(
        "sort_array(collect_list(struct(token_id, string(bytes) AS piece))).piece"
    ).scalar()
    lookup_col = f"_{uuid4().hex}"
    pieces_sql = f"transform({quoted(ids_col)}, _id -> get({lookup_col}, _id))"
    # No token is empty, so array_contains(_pieces, '') is only a null check: it returns NULL if any lookup failed.
    text_sql = "IF(array_contains(_pieces, '') IS NULL, NULL, array_join(_pieces, ''))"
    decoded = expr(f"binary(transform(array({pieces_sql}), _pieces -> {text_sql})[0])")
    return (
        encoded.withColumn(lookup_col, lookup_array)
        .withColumn(output_col, decoded)
        .drop(lookup_col)
    )
