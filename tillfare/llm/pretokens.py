"""Pre-tokenization: split texts into the words (pre-tokens) within which BPE merges are applied."""

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tillfare.llm.blocks import TextBlock

# The split pattern used to train the public 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")


def _find_word_starts(block: TextBlock) -> np.ndarray:
    """Return the start offsets of the ``SPLIT_PATTERN`` matches, vectorized over all bytes."""
    # Regex engines disagree on recent Unicode characters, so classify with the engine that the tokenizers use.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matchers = [
        tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        for pattern in _CHARACTER_CLASSES
    ]
    classes = block.classes(
        lambda char: next(
            (i for i, matcher in enumerate(matchers) if matcher.encode_ordinary(char)),
            len(matchers),
        )
    )
    text_ends = block.offsets[1:] - 1
    classes[text_ends] = separator_class = len(matchers) + 1
    is_start = classes != np.roll(classes, 1)

    # Split off the last whitespace character before non-whitespace. A plain space becomes part of the next word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == 0) & is_start[1:] & (classes[1:] != separator_class)
    )
    is_start[last_spaces + 1] = block.data[last_spaces] != ord(" ")
    while (is_continuation_byte := block.data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (block.data == ord("'")))
    lookahead = block.numbers(apostrophes, np.full(len(apostrophes), 3))
    for contraction in _CONTRACTIONS:
        matches = apostrophes[
            lookahead % 256 ** len(contraction) == int.from_bytes(contraction, "little")
        ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    is_start[text_ends] = False
    return np.flatnonzero(is_start)


def split_words(texts: pa.Array, pattern: str) -> pa.Array:
    """Return one list of ``pattern`` matches per text. The pattern must not have capturing groups."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()),
            pa.large_list(pa.large_string()),
        )
    block = TextBlock(texts)
    starts = _find_word_starts(block)
    offsets = block.bounds(starts)
    ends = np.roll(starts, -1)
    has_words = np.diff(offsets) > 0
    ends[offsets[1:][has_words] - 1] = block.offsets[1:][has_words] - 1
    return pa.LargeListArray.from_arrays(offsets, block.pieces(starts, ends))
