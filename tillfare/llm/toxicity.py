"""Toxicity classification by compression distance, comparing a toxic and a non-toxic zstandard dictionary.

Most of a toxic document is non-toxic text, so dictionaries built from each class's *frequent* content differ only by
noise. Three techniques strengthen the signal:

- Dictionaries are trained discriminatively. Each contains the word prefixes (stems) that distinguish its class, and
  the non-toxic one also contains the benign prefixes of the toxic stems.
- Before compression, each byte is encoded as a hash of the word prefix that ends at it. Matches must therefore begin at
  the start of a word, so "class" does not match "ass", and even a short stem saves more than a match costs.
- Texts are compressed in short windows and scored by their most toxic run of consecutive windows.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tillfare.llm.blocks import (
    WORD_BYTES,
    TextBlock,
    splitmix64,
    lengths_to_offsets,
    map_text_blocks,
    ranges,
)
from tillfare.llm.calibration import fit_platt_scaling, sigmoid
from tillfare.llm.sampling import sample_labelled_texts

_CODE_BYTES = 4
_BYTE_CODES = splitmix64(np.arange(1, 32 * 256 + 1, dtype=np.uint64))
_STEM_BYTES = range(3, 17)
# Minimum frequency ratio and log-likelihood ratio for assigning a stem to a class.
_MIN_RATE_RATIO, _MIN_SIGNIFICANCE = 6.0, 9.0
# Bin edges for a window's compression gain in bytes: about one, two, three and four additional matched letters.
_GAIN_THRESHOLDS = np.array([3, 7, 11, 15])
# Evidence is summed as fixed-point integers, so a text's score does not depend on the other texts in its block.
_EVIDENCE_SCALE = 1_000
_NUM_FOLDS = 4


class _EncodedTexts:
    """The lowercased words of a batch of texts, encoded as one prefix hash per byte plus one per word terminator."""

    def __init__(self, texts: pa.Array, dtype: type = np.uint32):
        block = TextBlock(pc.utf8_lower(texts))
        in_word = block.marks(WORD_BYTES)
        starts, ends = block.runs(in_word)
        self.text_bounds = block.bounds(starts)
        self.lengths = ends - starts + 1
        self.word_bounds = lengths_to_offsets(self.lengths)
        word_starts = self.word_bounds[:-1]
        self.depths = np.arange(self.word_bounds[-1], dtype=np.int32) - np.repeat(
            word_starts.astype(np.int32), self.lengths
        )
        word_bytes = (block.data * in_word).compress(in_word | np.roll(in_word, 1))
        byte_hashes = _BYTE_CODES.astype(dtype).take(
            (self.depths & 31) << 8 | word_bytes
        )
        prefix_sums = np.cumsum(byte_hashes, dtype=dtype)
        self.codes = prefix_sums - np.repeat(
            prefix_sums[word_starts] - byte_hashes[word_starts], self.lengths
        )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the non-toxic (``ordinary``) and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def gains(
        self, texts: pa.Array, window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one, and each text's window count."""
        encoded = _EncodedTexts(texts)
        window_counts = -(-np.diff(encoded.text_bounds) // window_words)
        window_starts = np.repeat(
            encoded.text_bounds[:-1], window_counts
        ) + window_words * ranges(np.zeros_like(window_counts), window_counts)
        if not len(window_starts):
            return np.empty(0, np.int64), window_counts
        byte_offsets = (
            np.append(encoded.word_bounds[window_starts], len(encoded.codes))
            * _CODE_BYTES
        )
        segments = np.column_stack([byte_offsets[:-1], np.diff(byte_offsets)]).astype(
            np.uint64
        )
        windows = zstandard.BufferWithSegments(
            encoded.codes.tobytes(), segments.tobytes()
        )
        return (
            _compressed_lengths(windows, self.ordinary)
            - _compressed_lengths(windows, self.toxic),
            window_counts,
        )


def _compressed_lengths(
    windows: zstandard.BufferWithSegments, dict_content: bytes
) -> np.ndarray:
    # Leading padding keeps an empty dictionary valid. The match search must be deep enough to find the longest stem.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    table_bits = max(len(dict_content).bit_length() + 2, 10)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=6,
        hash_log=table_bits,
        chain_log=table_bits,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _train_dictionaries(
    texts: pa.Array, is_toxic: np.ndarray, max_stems: int
) -> CompressionDictionaries:
    """Count stems per class and build each dictionary from the stems that a G-test associates with its class."""
    encoded = _EncodedTexts(texts, np.uint64)
    # Deduplicate words within each text so that a single repetitive text cannot skew the class counts.
    text_ids = np.repeat(np.arange(len(texts)), np.diff(encoded.text_bounds))
    _, word_indices = np.unique(
        encoded.codes[encoded.word_bounds[1:] - 1] + text_ids.astype(np.uint64),
        return_index=True,
    )
    lengths = np.minimum(encoded.lengths[word_indices], _STEM_BYTES[-1])
    positions = ranges(encoded.word_bounds[word_indices], lengths)
    in_toxic_text = np.repeat(is_toxic[text_ids[word_indices]], lengths)
    if in_toxic_text.all() or not in_toxic_text.any():
        return CompressionDictionaries(b"", b"")

    stem_ids = pa.array(encoded.codes[positions]).dictionary_encode().indices.to_numpy()
    total_counts = np.bincount(stem_ids)
    occurrence_index = np.empty(stem_ids.max() + 1, np.int64)
    occurrence_index[stem_ids] = np.arange(len(stem_ids))
    observed = np.stack(
        [np.bincount(stem_ids, ~in_toxic_text), np.bincount(stem_ids, in_toxic_text)]
    )
    lift = observed / np.outer(
        [1 - in_toxic_text.mean(), in_toxic_text.mean()], total_counts
    )
    significance = np.sum(observed * np.log(np.where(observed > 0, lift, 1)), axis=0)
    is_enriched = lift >= _MIN_RATE_RATIO * lift[::-1]
    stem_lengths = encoded.depths[positions[occurrence_index]] + 1

    def get_prefix_indices(stem_id: int) -> np.ndarray:
        """Return the indices into ``stem_ids`` of every prefix of the stem, shortest first."""
        return (
            np.arange(
                occurrence_index[stem_id] - stem_lengths[stem_id],
                occurrence_index[stem_id],
            )
            + 1
        )

    def select_stems(label: int) -> list[np.ndarray]:
        """Select the class's most significant stems such that none is a prefix of another."""
        candidates = np.flatnonzero(
            is_enriched[label]
            & (significance >= _MIN_SIGNIFICANCE)
            & (stem_lengths >= _STEM_BYTES[0])
        )
        selected, covered = {}, set()
        for stem_id in candidates[
            np.lexsort([-stem_lengths[candidates], -significance[candidates]])
        ].tolist():
            prefix_ids = stem_ids[get_prefix_indices(stem_id)].tolist()
            if (
                len(selected) < max_stems
                and stem_id not in covered
                and selected.keys().isdisjoint(prefix_ids)
            ):
                selected[stem_id] = get_prefix_indices(stem_id)
                covered.update(prefix_ids)
        return list(selected.values())

    def serialize(entries: list[np.ndarray]) -> bytes:
        return b"".join(
            dict.fromkeys(
                encoded.codes[positions[entry]].astype(np.uint32).tobytes()
                for entry in entries
            )
        )

    toxic_stems = select_stems(1)
    benign_prefixes = [
        entry[: np.max(np.flatnonzero(~is_enriched[1, stem_ids[entry]]), initial=0) + 1]
        for entry in toxic_stems
    ]
    return CompressionDictionaries(
        serialize(select_stems(0) + benign_prefixes), serialize(toxic_stems)
    )


def _max_segment_score(evidence: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return each text's maximum subarray sum of window evidence, corrected for text length and arcsinh-scaled."""
    text_starts = lengths_to_offsets(window_counts)[:-1]
    # Insert a large negative sentinel before each text so that segments cannot cross text boundaries.
    prefix_sums = np.cumsum(
        np.insert(evidence, text_starts, -np.abs(evidence).sum() - 1)
    )
    max_sums = np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums),
        text_starts + np.arange(len(window_counts)),
    )
    return np.arcsinh(max_sums / _EVIDENCE_SCALE - np.log(window_counts + 10))


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the evidence (scaled log-likelihood ratio) per gain bin, and the Platt scaling parameters."""

    dictionaries: CompressionDictionaries
    window_words: int
    evidence: np.ndarray
    slope: float
    intercept: float


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    gains, window_counts = model.dictionaries.gains(texts, model.window_words)
    raw_scores = _max_segment_score(
        model.evidence[np.digitize(gains, _GAIN_THRESHOLDS)], window_counts
    )
    return pa.array(
        np.where(
            window_counts > 0, sigmoid(model.slope * raw_scores + model.intercept), 0.0
        )
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, window_words: int, max_stems: int
) -> ToxicityModel:
    """Train the dictionaries, then calibrate the window-level evidence and the text-level scores."""
    num_bins = len(_GAIN_THRESHOLDS) + 1
    dictionaries = _train_dictionaries(texts, is_toxic, max_stems)
    if not dictionaries.toxic:
        return ToxicityModel(
            dictionaries, window_words, np.zeros(num_bins, np.int64), 0.0, -np.inf
        )

    # Calibrate on out-of-fold gains, since the dictionaries will not have seen the texts at inference time either.
    folds = np.arange(len(texts)) % _NUM_FOLDS
    fold_results = [
        _train_dictionaries(
            texts.filter(folds != fold), is_toxic[folds != fold], max_stems
        ).gains(texts.filter(folds == fold), window_words)
        for fold in range(_NUM_FOLDS)
    ]
    gains, window_counts = map(np.concatenate, zip(*fold_results))
    is_toxic = is_toxic[np.argsort(folds, kind="stable")]
    gain_bins = np.digitize(gains, _GAIN_THRESHOLDS)
    in_toxic_text = np.repeat(is_toxic, window_counts)
    non_toxic_rates, toxic_rates = (
        np.bincount(gain_bins[class_mask], minlength=num_bins)
        / max(class_mask.sum(), 1)
        + 1 / len(gain_bins)
        for class_mask in (~in_toxic_text, in_toxic_text)
    )
    evidence = np.rint(
        _EVIDENCE_SCALE * np.maximum.accumulate(np.log(toxic_rates / non_toxic_rates))
    ).astype(np.int64)
    platt_params = fit_platt_scaling(
        _max_segment_score(evidence[gain_bins], window_counts), is_toxic
    )
    return ToxicityModel(dictionaries, window_words, evidence, *platt_params)


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 4,
    max_stems: int = 2_000,
    max_examples: int = 3_000,
    max_sample_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Training uses at most ``max_examples`` full texts totalling at most ``max_sample_bytes``, split evenly between the
    classes if there is enough data. Other labels are ignored and duplicate texts count once. If the sample yields no
    toxic stems, for example when a class is missing or a table is empty, the model scores every text 0.
    """
    int_label = labels[label_col].try_cast("int")
    valid_labels_df = labels.filter(int_label.isin(0, 1)).withColumn(
        label_col, int_label
    )
    sample_labels, texts = sample_labelled_texts(
        documents,
        valid_labels_df,
        label_col,
        max_examples,
        max_sample_bytes,
        id_col,
        text_col,
    )
    is_toxic = sample_labels.to_numpy() == 1
    model = _fit(texts, is_toxic, window_words, max_stems)
    if not model.dictionaries.toxic:
        return model
    # The sample is more balanced than the corpus, so adjust the intercept to the corpus class prior.
    toxic_prior = valid_labels_df.agg(avg(valid_labels_df[label_col])).first()[0]
    prior_correction = np.log(toxic_prior / (1 - toxic_prior)) - np.log(
        is_toxic.sum() / (~is_toxic).sum()
    )
    return replace(model, intercept=model.intercept + prior_correction)


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or overwrite ``output_col`` with the probability that each full text is toxic. Does not shuffle.

    Texts without words, including null and empty ones, score 0. The score depends only on the text, so nulls in other
    columns have no effect and duplicate rows get the same score. Empty input returns an empty DataFrame.
    """
    return documents.withColumn(
        output_col, map_text_blocks(text_col, partial(_score, model), "double")
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose :func:`with_toxicity` score is below ``threshold``, leaving the schema unchanged."""
    return documents.filter(
        map_text_blocks(text_col, partial(_score, model), "double") < threshold
    )
