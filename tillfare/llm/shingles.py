"""Word shingle sets and their one-permutation MinHash signatures."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillfare.llm.blocks import TextBlock, byte_class, splitmix64, lengths_to_offsets

_WHITE_SPACE = byte_class(" \t\n\v\f\r")
_BIN_BITS = 8
NUM_BINS = 1 << _BIN_BITS


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text that has words, but fewer than ``shingle_words``,
    yields a single shingle.
    """
    block = TextBlock(pc.ascii_lower(texts))
    starts, ends = block.runs(~block.marks(_WHITE_SPACE))
    offsets = block.bounds(starts)
    # Zero-pad each text so that short texts get a full shingle and no shingle crosses into the next text.
    word_hashes = np.insert(
        block.hashes(starts, ends), np.repeat(offsets[1:], shingle_words), 0
    )
    hashes = word_hashes[: len(word_hashes) - shingle_words].copy()
    for position in range(1, shingle_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[position : position + len(hashes)]
    hashes = splitmix64(hashes).view(np.int64)

    word_counts = np.diff(offsets)
    text_starts = offsets[:-1] + shingle_words * np.arange(block.size)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    sets = [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(text_starts.tolist(), shingle_counts.tolist())
    ]
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate([hashes[:0], *sets])
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def compute_signatures(sets: pa.Array) -> np.ndarray:
    """Return a MinHash signature of ``NUM_BINS`` values per set.

    Two signatures agree at each position with probability equal to the Jaccard similarity of their sets. An element's
    hash serves as the single permutation, and its top bits select the bin. Each bin keeps its minimum. Empty bins use
    optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own probe sequence.
    """
    hashes = sets.flatten().to_numpy()
    bin_ids = np.repeat(
        np.arange(len(sets)) * NUM_BINS + NUM_BINS // 2, sets.value_lengths()
    ) + (hashes >> 64 - _BIN_BITS)
    min_indices = np.flatnonzero(np.diff(bin_ids, prepend=-1))
    signatures = np.zeros(len(sets) * NUM_BINS, np.int64)
    is_filled = np.zeros(len(sets) * NUM_BINS, bool)
    signatures[bin_ids[min_indices]], is_filled[bin_ids[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(
        ~is_filled & np.repeat(sets.value_lengths().to_numpy() > 0, NUM_BINS)
    )
    probe_orders = np.argsort(
        splitmix64(np.arange(NUM_BINS * NUM_BINS, dtype=np.uint64)).reshape(
            NUM_BINS, NUM_BINS
        )
    )
    for probe_offsets in probe_orders.T - np.arange(NUM_BINS):
        source_bins = empty_bins + probe_offsets[empty_bins & NUM_BINS - 1]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins.compress(~is_filled[source_bins])
    return signatures.reshape(-1, NUM_BINS)


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` signature values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs with similarity equal to ``threshold``."""
        for rows in range(NUM_BINS, 0, -1):
            collision_prob = threshold**rows
            if (1 - collision_prob) ** (NUM_BINS // rows) <= 1 - recall:
                return cls(
                    (
                        1
                        if collision_prob == 1
                        else ceil(log(1 - recall) / log(1 - collision_prob))
                    ),
                    rows,
                )
        raise ValueError(
            f"{NUM_BINS} bins cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def buckets(self, signatures: np.ndarray) -> pa.Array:
        """Return each signature's bucket key for every band. Keys are salted by band, so bands do not share buckets."""
        band_values = (
            signatures[:, : self.bands * self.rows]
            .view(np.uint64)
            .reshape(-1, self.rows, self.bands)
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = splitmix64(keys + band_values[:, row])
        return pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), self.bands
        )
