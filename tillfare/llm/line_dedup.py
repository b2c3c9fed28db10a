"""Line-level deduplication: remove blocks of lines that appear in an earlier document, using pairwise alignment.

Candidate pairs share an *anchor*: the hash of a line that is too long to repeat by chance. A short line such as
"Yes." is not evidence of duplication, so it is hashed together with adjacent lines until the window is long enough.
Each document containing an anchor is paired only with the first document containing it, so the number of pairs is
linear in the number of copies, even for a passage that appears in a third of the corpus.

Only per-section outlines (line numbers and hashes) are shuffled. Long documents are aligned section by section, which
bounds the cost of each pair.
"""

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from xxhash import xxh3_64_intdigest

from tillfare.functions.sql import columns, quoted
from tillfare.llm.blocks import map_text_blocks
from tillfare.llm.lookups import ID_ROW_SIZE_BYTES, broadcast_if_small
from tillfare.llm.patience import find_common_blocks
from tillfare.operators.joins import join_many_to_one
from tillfare.sources.scratch import Workspace

_SECTION_TYPE = pa.struct(
    dict.fromkeys(("numbers", "lines", "openings", "closings"), pa.list_(pa.int64()))
)
_SECTIONS_SCHEMA = f"array<struct<{', '.join(f'{name}: array<bigint>' for name in _SECTION_TYPE.names)}>>"


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) - (1 << 63)


def _build_sections(text: str, min_block_chars: int, section_lines: int) -> list[dict]:
    """Split a text into sections holding the line number, hash and up to two anchors of each non-blank line.

    The anchors hash the shortest windows of at least ``min_block_chars`` characters that start and end at the line.
    Every block is a union of such windows.
    """
    non_blank = {
        line_number: line
        for line_number, raw_line in enumerate(text.split("\n"))
        if (line := raw_line.strip())
    }
    line_numbers = list(non_blank)
    lines = list(non_blank.values())
    hashes = list(map(_hash, lines))
    char_offsets = [0, *accumulate(map(len, lines))]

    def get_opening_anchor(first: int) -> int | None:
        end = bisect_left(char_offsets, char_offsets[first] + min_block_chars)
        return (
            None
            if end > len(lines)
            else (
                hashes[first]
                if end == first + 1
                else _hash("\n".join(lines[first:end]))
            )
        )

    def get_closing_anchor(last: int) -> int | None:
        first = bisect_right(char_offsets, char_offsets[last + 1] - min_block_chars) - 1
        return (
            _hash("\n".join(lines[first : last + 1]), seed=1)
            if 0 <= first < last
            else None
        )

    sections = []
    for first_line in range(0, len(lines), section_lines):
        section_range = range(first_line, first_line + section_lines)
        # Overlap the adjacent sections by enough lines to cover any anchor's window. These lines get no anchors here.
        start, end = max(section_range.start - min_block_chars, 0), min(
            section_range.stop + min_block_chars, len(lines)
        )
        anchors = [
            [anchor_fn(i) if i in section_range else None for i in range(start, end)]
            for anchor_fn in (get_opening_anchor, get_closing_anchor)
        ]
        sections.append(
            dict(
                zip(
                    _SECTION_TYPE.names,
                    [line_numbers[start:end], hashes[start:end], *anchors],
                )
            )
        )
    return sections


def _build_sections_batch(
    min_block_chars: int, section_lines: int, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [
            _build_sections(text, min_block_chars, section_lines)
            for text in texts.to_pylist()
        ],
        pa.list_(_SECTION_TYPE),
    )


def _find_aligned_lines(
    source_outlines: pa.Array, target_outlines: pa.Array
) -> pa.Array:
    """Return the target line numbers in blocks shared with the source, including blank lines inside a block."""

    def align(source: dict, target: dict) -> list[int]:
        line_numbers, aligned = target["numbers"], set()
        for anchor_field in ("openings", "closings"):
            for block in find_common_blocks(
                source["lines"],
                target["lines"],
                source[anchor_field],
                target[anchor_field],
            ):
                aligned.update(
                    range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
                )
        return sorted(aligned)

    pairs = zip(source_outlines, target_outlines)
    return pa.array(
        (align(source.as_py(), target.as_py()) for source, target in pairs),
        pa.list_(pa.int32()),
    )


def _find_candidate_pairs(
    sections: DataFrame, max_documents: int | None, workspace: Workspace
) -> DataFrame:
    """Pair each section with the ``source`` sections in which its anchors first occur."""
    distinct_anchors_sql = (
        "array_compact(array_union(outline.openings, outline.closings))"
    )
    anchors = sections.selectExpr(
        "doc", "section", f"explode({distinct_anchors_sql}) AS anchor"
    )
    agg_exprs = {"first": "min(struct(doc, section))", "last": "max(doc)"}
    if max_documents is not None:
        agg_exprs["last"] = (
            f"IF(count(DISTINCT doc) <= {max_documents}, max(doc), NULL)"
        )
    shared_anchors = (
        anchors.groupBy("anchor").agg(*columns(agg_exprs)).filter("first.doc < last")
    )
    first_occurrences = workspace.materialize(
        shared_anchors.selectExpr(
            "anchor", "first.doc AS source", "first.section AS source_section"
        )
    )
    return workspace.materialize(
        join_many_to_one(anchors, first_occurrences, ["anchor"])
        .filter("source < doc")
        .drop("anchor")
        .distinct()
    )


def find_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_block_chars: int = 50,
    max_documents: int | None = None,
    section_lines: int = 256,
) -> DataFrame:
    """Return the ``id`` of each document with repeated blocks, their zero-based ``line_numbers`` and ``source_ids``.

    Texts are split on line feeds, lines are stripped before comparison, and blank lines are skipped. A block is
    repeated if its lines total at least ``min_block_chars`` characters and also appear consecutively in a document
    with a smaller id. All such blocks are found, however many documents share them, unless ``max_documents`` is set
    to skip boilerplate. Repeats within one document, or between rows with the same id, are ignored.
    """
    if min(min_block_chars, section_lines) < 1:
        raise ValueError("min_block_chars and section_lines must be positive")
    texts = documents.selectExpr(
        f"{quoted(id_col)} AS doc", f"{quoted(text_col)} AS text"
    ).dropna(subset="doc")
    outlines_col = map_text_blocks(
        "text",
        partial(_build_sections_batch, min_block_chars, section_lines),
        _SECTIONS_SCHEMA,
    )
    with Workspace(documents.sparkSession) as workspace:
        outlines = texts.select("doc", outlines_col.alias("outlines"))
        sections = workspace.materialize(
            outlines.selectExpr("doc", "posexplode(outlines) AS (section, outline)")
        )
        pairs = _find_candidate_pairs(sections, max_documents, workspace)
        source_sections = sections.toDF("source", "source_section", "source_outline")
        joined = join_many_to_one(
            pairs, source_sections, ["source", "source_section"]
        ).join(sections, ["doc", "section"])
        aligned = joined.withColumn(
            "lines",
            arrow_udf(_find_aligned_lines, "array<int>")("source_outline", "outline"),
        )
        agg_exprs = {
            "line_numbers": "sort_array(array_distinct(flatten(collect_set(lines))))",
            "source_ids": "sort_array(collect_set(source))",
        }
        per_document = aligned.groupBy(col("doc").alias("id")).agg(*columns(agg_exprs))
        return broadcast_if_small(
            per_document,
            f"{ID_ROW_SIZE_BYTES} + 4 * size(line_numbers) + 8 * size(source_ids)",
        )


def _remove_repeated_lines(
    documents: DataFrame, id_col: str, text_col: str, options: dict
) -> DataFrame:
    """Return each ``row`` as a struct with its repeated lines removed, plus ``line_numbers`` and ``source_ids``."""
    packed = documents.selectExpr(f"{quoted(id_col)} AS id", "struct(*) AS row")
    text_sql = f"row.{quoted(text_col)}"
    deduplicated_sql = f"""transform(array(split({text_sql}, '\\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), line_numbers), number -> lines[number]), '\\n'))[0]"""
    cleaned_row = col("row").withField(
        quoted(text_col),
        expr(f"IF(line_numbers IS NULL, {text_sql}, {deduplicated_sql})"),
    )
    return packed.join(
        find_repeated_lines(documents, id_col, text_col, **options), "id", "left"
    ).withColumn("row", cleaned_row)


def delete_repeated_blocks(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Delete the lines found by :func:`find_repeated_lines`, and add ``n_lines_deleted`` and ``source_ids``.

    No rows are dropped; a fully duplicated document ends up with an empty text. Existing columns with the added names
    are overwritten and all others are preserved. Null and empty texts and rows with a null id are unchanged, long
    texts are not truncated, and duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    row = col("row").withField(
        "n_lines_deleted", expr("bigint(coalesce(array_size(line_numbers), 0))")
    )
    row = row.withField("source_ids", expr("coalesce(source_ids, array())"))
    return (
        _remove_repeated_lines(documents, id_col, text_col, options)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_blocks(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Like :func:`delete_repeated_blocks`, but add no columns and drop documents left blank by the deletion."""
    has_content = f"line_numbers IS NULL OR row.{quoted(text_col)} RLIKE '(?U)\\\\S'"
    return (
        _remove_repeated_lines(documents, id_col, text_col, options)
        .filter(has_content)
        .select("row.*")
    )
