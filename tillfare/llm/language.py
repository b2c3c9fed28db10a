"""Word-level language identification with a linear-chain conditional random field (CRF), supporting code-switching.

Each word gets a score per language from its byte n-grams, its prefixes and suffixes, and its lexicon entry. Learned
transition weights let neighbouring words disambiguate it. Corpora are labelled per document rather than per word, so
the CRF is trained on synthetic sequences built by concatenating segments sampled from the labelled documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillfare.llm.blocks import (
    TextBlock,
    lengths_to_offsets,
    map_text_blocks,
    ranges,
    make_struct_array,
    with_struct_fields,
)
from tillfare.llm.crf import forward_backward, compute_potentials
from tillfare.llm.sampling import sample_labelled_texts

UNDETERMINED = "und"

_HASH_BITS = 16
_AFFIX_BYTES = (3, 4, 6)
# Long texts are split into consecutive sequences of this many words, which are decoded together as one batch.
_MAX_CHAIN_WORDS = 512
_TRAINING_RUNS = 128
_MEAN_RUN_WORDS = 20
_RUNS_PER_CHAIN = 2
_LEARNING_RATE = 0.2

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<start: int, end: int, lang: string>>>"


class _TokenizedTexts:
    """Texts split into alphabetic tokens, encoded as indices into a lower-cased ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(texts)
        self.starts, self.ends = self.block.runs(
            self.block.classes(str.isalpha).view(bool)
        )
        self.bounds = self.block.bounds(self.starts)
        encoded = self.block.pieces(self.starts, self.ends).dictionary_encode()
        self.vocabulary = pc.utf8_lower(encoded.dictionary)
        self.numbers = encoded.indices.to_numpy()


class _FeatureIndices:
    """Weight matrix row indices for distinct words: ``grams`` are per-byte features, ``wholes`` are per-word features."""

    def __init__(self, words: pa.Array, lexicon: pa.Array):
        # Words are separated by line feeds, which double as word boundary markers in n-grams.
        block = TextBlock(words)
        self.firsts = block.offsets[:-1]
        self.sizes = np.diff(block.offsets)
        unigrams = block.data.astype(np.uint64)
        bigrams = np.roll(unigrams, 1) << 8 | unigrams
        trigrams = bigrams << 8 | np.roll(unigrams, -1) * (block.data != ord("\n"))
        affixes = []
        for size in _AFFIX_BYTES:
            size = np.minimum(size, self.sizes - 1)
            affixes += [
                block.numbers(self.firsts, size),
                block.numbers(block.offsets[1:] - 1 - size, size),
            ]
        hashed = [
            (
                (values << 4 | feature_type) * np.uint64(0x9E3779B97F4A7C15)
                >> 64 - _HASH_BITS
            ).view(np.int64)
            for feature_type, values in enumerate(
                [unigrams, bigrams, trigrams, *affixes]
            )
        ]
        lexicon_indices = pc.index_in(words, lexicon).fill_null(len(lexicon)).to_numpy()
        self.grams = hashed[:3]
        self.wholes = [*hashed[3:], lexicon_indices + (1 << _HASH_BITS)]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each word for each language."""
        byte_scores, word_scores = (
            sum(weights.take(indices, axis=0) for indices in group)
            for group in (self.grams, self.wholes)
        )
        return np.add.reduceat(byte_scores, self.firsts) + word_scores

    def gradient(self, score_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Backpropagate the gradient of the word scores to the weight matrix."""
        indices = np.concatenate(self.grams + self.wholes)
        feature_grads = np.concatenate(
            [np.repeat(score_grads, self.sizes, axis=0)] * len(self.grams)
            + [score_grads] * len(self.wholes)
        )
        return np.column_stack(
            [np.bincount(indices, grad, num_features) for grad in feature_grads.T]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF: its languages, lexicon of frequent words, feature weights and transition weights."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray


def _fit(
    labels: pa.Array, texts: pa.Array, lexicon_words: int, steps: int
) -> LanguageModel:
    """Fit the CRF by maximising the conditional likelihood with AdaGrad. The texts must be sorted by label."""
    tokens = _TokenizedTexts(texts)
    token_counts = np.diff(tokens.bounds)
    encoded = labels.filter(token_counts > 0).cast(pa.string()).dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    lang_sizes = np.bincount(encoded.indices, token_counts[token_counts > 0]).astype(
        np.int64
    )
    top_word_ids = np.argsort(-np.bincount(tokens.numbers), kind="stable")[
        :lexicon_words
    ]
    lexicon = tokens.vocabulary.take(top_word_ids).unique()
    weights = np.zeros(
        ((1 << _HASH_BITS) + len(lexicon) + 1, len(languages)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)), np.float32)

    rng = np.random.default_rng(0)
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(steps if len(languages) > 1 else 0):
        run_labels = rng.integers(len(languages), size=_TRAINING_RUNS)
        run_lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, _TRAINING_RUNS), lang_sizes[run_labels]
        )
        run_starts = lengths_to_offsets(lang_sizes)[run_labels] + rng.integers(
            lang_sizes[run_labels] - run_lengths + 1
        )
        word_ids, inverse = np.unique(
            tokens.numbers[ranges(run_starts, run_lengths)], return_inverse=True
        )
        targets = np.repeat(run_labels, run_lengths)
        lengths = run_lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)

        features = _FeatureIndices(tokens.vocabulary.take(word_ids), lexicon)
        token_grads, transition_grads = forward_backward(
            compute_potentials(features.scores(weights))[inverse],
            lengths,
            transitions,
            True,
        )
        token_grads[np.arange(len(targets)), targets] -= 1
        next_positions = ranges(lengths_to_offsets(lengths)[:-1] + 1, lengths - 1)
        np.subtract.at(
            transition_grads, (targets[next_positions - 1], targets[next_positions]), 1
        )
        word_grads = np.column_stack(
            [np.bincount(inverse, grad) for grad in token_grads.T]
        )
        # The few transition weights need a higher learning rate, because each word's score sums dozens of features.
        updates = (
            (weights, features.gradient(word_grads, len(weights)), 1),
            (transitions, transition_grads, 3),
        )
        for (params, gradient, lr_scale), accumulator in zip(updates, accumulators):
            accumulator += gradient**2
            params -= lr_scale * _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return LanguageModel(languages, lexicon, weights, transitions)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    tokens = _TokenizedTexts(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    token_counts = np.diff(tokens.bounds)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    labels = np.zeros(0, np.int64)
    text_starts = tokens.bounds[:-1][token_counts > 0]
    if len(text_starts):
        chain_counts = -(-token_counts // _MAX_CHAIN_WORDS)
        lengths = np.minimum(
            np.repeat(token_counts, chain_counts)
            - _MAX_CHAIN_WORDS * ranges(np.zeros_like(chain_counts), chain_counts),
            _MAX_CHAIN_WORDS,
        )
        emissions = compute_potentials(
            _FeatureIndices(tokens.vocabulary, model.lexicon).scores(model.weights)
        )
        marginals, _ = forward_backward(
            emissions.take(tokens.numbers, axis=0), lengths, model.transitions
        )
        labels = marginals.argmax(axis=1)
        totals = np.add.reduceat(marginals, text_starts, dtype=np.float64)
        predictions[token_counts > 0], scores[token_counts > 0] = totals.argmax(
            axis=1
        ), totals.max(axis=1) / totals.sum(axis=1)

    is_span_start = np.diff(labels, prepend=-1) != 0
    is_span_start[text_starts] = True
    spans = tokens.block.spans(
        tokens.starts[is_span_start],
        tokens.ends[np.roll(is_span_start, -1)],
        lang=lang_names.take(labels[is_span_start]),
    )
    return make_struct_array(
        lang_pred=lang_names.take(predictions), score=scores.round(6), lang_spans=spans
    )


def train(
    documents: DataFrame,
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 4_000,
    max_sample_bytes: int = 8 << 20,
    lexicon_words: int = 10_000,
    steps: int = 120,
) -> LanguageModel:
    """Train a model on at most ``max_examples`` texts and ``max_sample_bytes`` in total, split across the languages.

    Rows with no id, no label or no letters are ignored, and duplicates count once. Without any usable training data,
    the model predicts ``und`` (undetermined) for every text.
    """
    labels, texts = sample_labelled_texts(
        documents,
        documents,
        label_col,
        max_examples,
        max_sample_bytes,
        id_col,
        text_col,
    )
    return _fit(labels, texts, lexicon_words, steps)


def with_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word in each text, without a shuffle.

    Adds ``lang_pred`` (the language with the highest expected word count; ties go to the first in order), ``score``
    (its expected fraction of the words) and ``lang_spans`` (spans of consecutive words in one language, as code point
    offsets). Existing columns with these names are overwritten; all others are preserved.

    Texts without letters, including null and empty ones, get ``und``, a score of 0 and no spans. Predictions depend
    only on the text, so nulls in other columns have no effect and duplicate rows get the same result. Empty input
    returns an empty DataFrame.
    """
    block_bytes = (16 << 20) // max(len(model.languages), 4)
    return with_struct_fields(
        documents,
        map_text_blocks(
            text_col,
            partial(_predict_languages, model),
            _PREDICTION_SCHEMA,
            block_bytes,
        ),
    )
