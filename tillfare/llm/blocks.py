"""Vectorised text processing within a Spark task, using byte arrays instead of per-string loops."""

import string
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from tillfare.functions.sql import quoted

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def byte_class(ascii_chars: str, non_ascii: bool = False) -> bytes:
    """Build a lookup table for :meth:`TextBlock.marks` matching ``ascii_chars`` and optionally all non-ASCII bytes."""
    return bytes(
        non_ascii if byte > 127 else chr(byte) in ascii_chars for byte in range(256)
    )


WORD_BYTES = byte_class(string.ascii_letters + string.digits, non_ascii=True)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def make_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TextBlock:
    """A batch of texts in one contiguous UTF-8 buffer, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        joined = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.size = len(texts)
        self.offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
        self.raw = (
            joined.buffers()[2][: self.offsets[-1]].to_pybytes() if self.size else b""
        )
        self.data = np.frombuffer(self.raw, np.uint8)

    def marks(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the character class (0-255) of each byte. Each distinct character is classified once."""
        ascii_classes = bytes(classify(chr(byte)) for byte in range(128)) + bytes(128)
        classes = np.frombuffer(self.raw.translate(ascii_classes), np.uint8).copy()
        non_ascii_indices = np.flatnonzero(self.data > 127)
        code_points = np.frombuffer(
            self.data[non_ascii_indices].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        encoded = pa.array(code_points).dictionary_encode()
        non_ascii_classes = np.array(
            [
                classify(chr(code_point))
                for code_point in encoded.dictionary.to_pylist()
            ],
            np.uint8,
        )
        classes[non_ascii_indices] = np.repeat(
            non_ascii_classes[encoded.indices.to_numpy()],
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of true values. The mask must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substrings at sorted, non-overlapping byte ranges."""
        boundaries = np.append(np.column_stack([starts, ends]), len(self.raw))
        with_gaps = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, self.raw))],
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def numbers(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each range as a little-endian uint64."""
        sliding_windows = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(8), strides=1
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        hashes = splitmix64(
            self.numbers(starts, lengths)
            + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = splitmix64(
                hashes[pending]
                + self.numbers(starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            (xxh3_64_intdigest(self.raw[starts[i] : ends[i]]) for i in pending),
            np.uint64,
        )
        return hashes

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return the list offsets that group sorted byte positions by text."""
        return np.searchsorted(positions, self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray, **fields) -> pa.Array:
        """Convert byte ranges, sorted by start, to per-text lists of ``start`` and ``end`` code point offsets."""
        continuation_indices = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            positions - np.searchsorted(continuation_indices, positions)
            for positions in (self.offsets[self.owners(starts)], starts, ends)
        )
        span_structs = make_struct_array(
            start=start - text_start, end=end - text_start, **fields
        )
        return pa.LargeListArray.from_arrays(self.bounds(starts), span_structs)


def split_into_blocks(
    values: pa.Array, sizes: pa.Array, block_size: int
) -> Iterator[pa.Array]:
    """Split an array into slices with a total size of about ``block_size`` each. Values are never split."""
    block_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // block_size
    boundaries = [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(values)]
    return (values[start:end] for start, end in zip(boundaries, boundaries[1:]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few megabytes, unless it is already configured.

    Spark's default suits small rows. Processing a text batch keeps several copies of it outside the executor heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_arrow_memory() -> None:
    """Return unused Arrow pool memory to the OS. A reused Python worker would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()


def sanitize_text(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return expr(f"coalesce(make_valid_utf8(CAST({quoted(col_name)} AS string)), '')")


def map_text_blocks(
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF, producing one ``return_type`` (DDL) value per text."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        release_arrow_memory()
        blocks = split_into_blocks(texts, pc.binary_length(texts), block_bytes)
        return pa.concat_arrays([func(block).cast(arrow_type) for block in blocks])

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for every filter.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text_col)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid4().hex}"
    with_struct_df = df.withColumn(temp_col, struct_col)
    return with_struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in with_struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
