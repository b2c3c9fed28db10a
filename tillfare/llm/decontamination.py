"""Detect and remove benchmark contamination in training text, using one FM-index per shard of documents.

Each task indexes its input documents shard by shard and searches every shard for all benchmark windows (word n-grams).
The documents are never shuffled, so heavily duplicated documents and hot passages cannot cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, expr

from tillfare.functions.sql import quoted
from tillfare.llm import spans
from tillfare.llm.blocks import (
    WORD_BYTES,
    TextBlock,
    lengths_to_offsets,
    map_text_blocks,
    ranges,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tillfare.llm.fm_index import FMIndex
from tillfare.sources.scratch import checkpoint

_CONTAMINATION_SCHEMA = """struct<
    n_words: bigint, item_ids: array<string>, hits: array<struct<start: int, end: int, first_word: int, end_word: int>>
>"""
# Symbol 0 is the index terminator. Symbol 1 separates documents so that matches cannot cross document boundaries.
_DOCUMENT_END, _FIRST_WORD = 1, 2


class _TokenizedTexts:
    """The words of a block of texts, dictionary-encoded as indices into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(pc.ascii_lower(texts))
        self.starts, self.ends = self.block.runs(self.block.marks(WORD_BYTES))
        self.bounds = self.block.bounds(self.starts)
        encoded = self.block.pieces(self.starts, self.ends).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The search windows for a block of benchmark items, stored as ranges over the items' words."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = _TokenizedTexts(items["text"].combine_chunks())
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    starts = ranges(words.bounds[:-1], window_counts)
    return _BenchmarkWindows(
        words.vocabulary,
        words.numbers,
        starts,
        lengths[item_indices],
        item_indices,
        items["id"].combine_chunks(),
    )


def _search_shard(windows: _BenchmarkWindows, texts: pa.Array) -> pa.Array:
    """Index a shard and locate all window matches, skipping windows with words outside the shard's vocabulary."""
    words = _TokenizedTexts(texts)
    index = FMIndex(
        np.insert(words.numbers + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
    )

    shard_word_ids = (
        pc.index_in(windows.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.numbers]
    )
    oov_prefix_sums = lengths_to_offsets(shard_word_ids < 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[windows.starts]
        == oov_prefix_sums[windows.starts + windows.lengths]
    )
    first_rows, counts = index.search(
        shard_word_ids + _FIRST_WORD,
        windows.starts[candidates],
        windows.lengths[candidates],
    )
    matches = pa.table(
        {
            "row": first_rows,
            "count": counts,
            "length": windows.lengths[candidates],
            "item": windows.items[candidates],
        }
    ).filter(counts > 0)

    # Deduplicate windows shared by several items so that each is located only once.
    distinct_matches = matches.group_by(
        ["row", "count", "length"], use_threads=False
    ).aggregate([])
    rows, counts, lengths = (
        distinct_matches[name].to_numpy() for name in ("row", "count", "length")
    )
    positions = index.locate(ranges(rows, counts))
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    first_words = positions - doc_indices
    lengths = np.repeat(lengths, counts)
    occurrences = pa.table(
        {"document": doc_indices, "row": np.repeat(rows, counts), "length": lengths}
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        item_ids=_items_per_document(
            occurrences, matches, windows.item_ids, len(texts)
        ),
        hits=_merge_occurrences(words, first_words, first_words + lengths),
    )


def _items_per_document(
    occurrences: pa.Table, matches: pa.Table, item_ids: pa.Array, documents: int
) -> pa.Array:
    distinct_occurrences = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([])
    pairs = distinct_occurrences.join(matches, ["row", "length"], use_threads=False)
    pairs = (
        pairs.group_by(["document", "item"], use_threads=False)
        .aggregate([])
        .sort_by("document")
    )
    offsets = np.searchsorted(pairs["document"].to_numpy(), np.arange(documents + 1))
    return pa.LargeListArray.from_arrays(
        offsets, item_ids.take(pairs["item"].to_numpy())
    )


def _merge_occurrences(
    words: _TokenizedTexts, first_words: np.ndarray, end_words: np.ndarray
) -> pa.Array:
    """Merge overlapping word ranges. Sorting starts and ends independently preserves the gaps between ranges."""
    first_words = np.sort(first_words)
    end_words = np.sort(end_words)
    is_span_start = first_words >= np.concatenate([[0], end_words])[:-1]
    first_words = first_words[is_span_start]
    end_words = end_words[np.roll(is_span_start, -1)]
    starts = words.starts[first_words]
    ends = words.ends[end_words - 1]
    doc_offsets = words.bounds[words.block.owners(starts)]
    return words.block.spans(
        starts,
        ends,
        first_word=first_words - doc_offsets,
        end_word=end_words - doc_offsets,
    )


def _fetch_item_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Collect items to the driver in blocks, checking first that each fits in ``block_bytes`` or is a single item."""
    num_items, total_bytes = items.selectExpr(
        "count(*)", "sum(octet_length(concat_ws('', id, text)) + 16L)"
    ).first()
    if num_items <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    num_buckets = min(int(1.2 * total_bytes / block_bytes) + 1, num_items)
    for bucket in range(num_buckets):
        bucket_items = items.filter(
            f"pmod(xxhash64(id, text, {depth}), {num_buckets}) = {bucket}"
        )
        yield from filter(len, _fetch_item_blocks(bucket_items, block_bytes, depth + 1))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. A word in a document counts as a
    hit if it is part of any window match. Matching is exact. A benchmark larger than ``benchmark_block_bytes``
    requires one pass over the documents per block of that size.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted, distinct strings) and ``spans`` (the merged matches, as code
    point offsets). Existing columns with these names are replaced; all others are preserved.

    Rows are processed independently, so document ids are not used and duplicate rows get the same result. Null and
    empty texts have no words. Items without words match nothing, and rows that share an item id count as one item.
    Items with a null id produce hits but are omitted from ``item_ids``. An empty benchmark produces no hits, and
    empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    item_id = col(quoted(item_id_col)).cast("string")
    items = benchmark.select(
        item_id.alias("id"), sanitize_text(item_text_col).alias("text")
    ).distinct()

    results_col = f"_{uuid4().hex}"
    annotated = None
    hits_sql = f"{results_col}[0].hits"
    text_spans_sql = (
        f"transform({hits_sql}, _hit -> struct(_hit.start AS start, _hit.end AS end))"
    )
    word_spans_sql = f"transform({hits_sql}, _hit -> struct(_hit.first_word AS start, _hit.end_word AS end))"
    for block in _fetch_item_blocks(items, benchmark_block_bytes):
        block_result = map_text_blocks(
            text_col,
            partial(_search_shard, _build_windows(block, window_words)),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )
        if annotated is None:
            annotated = documents.withColumn(results_col, array(block_result))
        else:
            annotated = checkpoint(annotated).withColumn(
                results_col, array_append(results_col, block_result)
            )
            hits_sql = f"flatten({results_col}.hits)"
            text_spans_sql = spans.merge_spans(hits_sql)
            word_spans_sql = spans.merge_spans(hits_sql, "first_word", "end_word")
    summary_sql = f"""struct(
        {results_col}[0].n_words AS n_words,
        aggregate({word_spans_sql}, 0L, (_sum, _span) -> _sum + _span.end - _span.start) AS n_hit,
        sort_array(array_distinct(array_compact(flatten({results_col}.item_ids)))) AS item_ids,
        {text_spans_sql} AS spans
    )"""
    return with_struct_fields(annotated, expr(summary_sql)).drop(results_col)


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, and drop fully contaminated documents.

    All input columns are preserved, regardless of name. Documents without hits, including null and empty ones, are
    returned unchanged.
    """
    packed = documents.selectExpr("struct(*) AS row", f"{quoted(text_col)} AS text")
    retained = find_contamination(packed, benchmark, **options).filter(
        "n_hit = 0 OR n_hit < n_words"
    )
    cleaned_text = expr(
        f"""IF(n_hit = 0, text, {spans.replace_disjoint("text", "spans", "''")})"""
    )
    return retained.select(
        col("row").withField(quoted(text_col), cleaned_text).alias("row")
    ).select("row.*")
