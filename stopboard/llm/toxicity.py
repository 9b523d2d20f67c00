"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A logistic model scores each sentence from its words. A document is toxic if any of its sentences is, so its probability
is the noisy-OR 1 - prod(1 - p). Fitting this to document labels attributes each label to the sentences that explain it,
so the model can flag a single sentence in a long, otherwise non-toxic text.

The features of a word are the word itself and its 4-, 6- and 8-byte prefixes, which generalize to unseen inflections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stopboard.llm import arrays, corpus
from stopboard.llm.labelled import Adam, LabelledSample, draw_stratified_sample, sigmoid

ROWS_PER_LABEL = 4000
BYTES_PER_LABEL = 12 * 2**20

_STEM_BYTES = (4, 6, 8)
_STEPS = 300
_LEARNING_RATE = 0.3
_PENALTY = 0.1
_DROPOUT = 0.5
_BLOCK_BYTES = 2 * 2**20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of symbols and punctuation (U+0080 to U+00BF, U+2000 to U+2FFF), mapped to their sequence lengths.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts, stored as byte spans of `data`. Sentences with no words are omitted."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_of_sentence: np.ndarray
    words: pa.Array
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences.

        A sentence starts at its first word and ends at a line break, at `.`, `!` or `?` followed by whitespace, or at
        the end of the text.
        """
        data, offsets = arrays.flatten_bytes(texts)
        data, offsets = np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(
            len(offsets)
        )
        in_word = _IS_WORD_BYTE[data]
        for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        word_starts, word_stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        words = arrays.to_binary_array(
            data[in_word], arrays.lengths_to_offsets(word_stops - word_starts)
        ).view(pa.string())

        is_break = (data == ord("\n")) | (data == ord("\r"))
        is_break[1:] |= (data[1:] <= ord(" ")) & np.logical_or.reduce(
            [data[:-1] == mark for mark in b".!?"]
        )
        breaks = np.flatnonzero(is_break)
        n_words = np.diff(np.searchsorted(word_starts, breaks), prepend=0)
        stops = breaks[n_words > 0]
        n_words = n_words[n_words > 0]
        starts = word_starts[arrays.lengths_to_offsets(n_words)[:-1]]
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        sentence_of_word = np.repeat(np.arange(len(stops)), n_words)
        return cls(
            data,
            offsets,
            starts,
            stops,
            text_idx,
            pc.utf8_lower(words),
            sentence_of_word,
        )

    def features(self) -> np.ndarray:
        """Return 64-bit feature hashes, with one row per feature type and one column per word."""
        data, offsets = arrays.flatten_bytes(self.words)
        windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
        lengths = np.diff(offsets)
        masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)[
            np.minimum(lengths, 8)
        ]
        prefix = windows[offsets[:-1]] & masks
        suffix = windows[np.maximum(offsets[1:] - 8, offsets[:-1])] & masks
        stems = [
            arrays.splitmix64_mix(prefix & (2 ** (8 * n) - 1)) + n for n in _STEM_BYTES
        ]
        return np.stack(
            [
                arrays.splitmix64_mix(prefix) ^ (suffix + lengths.astype(np.uint64)),
                *stems,
            ]
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and vocabulary index of each occurrence of a feature in `vocabulary`."""
        features = self.features()
        vocab_idx = (
            pc.index_in(features.ravel(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
        feature_type, word_idx = np.nonzero(vocab_idx >= 0)
        return word_idx, vocab_idx[feature_type, word_idx]


@dataclass(frozen=True)
class SentenceModel:
    """A logistic model: a sentence's logit is `bias` plus the weight of each occurrence of a `vocabulary` feature."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        word_idx, vocab_idx = sentences.occurrences(self.vocabulary)
        return self.bias + np.bincount(
            sentences.sentence_of_word[word_idx],
            self.weights[vocab_idx],
            len(sentences.starts),
        )


def noisy_or(logits: np.ndarray, bag_idx: np.ndarray, n_bags: int) -> np.ndarray:
    """Return each bag's probability of having at least one positive instance, assuming independent instances."""
    return -np.expm1(-np.bincount(bag_idx, np.logaddexp(0, logits), n_bags)) + 0.0


@dataclass(frozen=True)
class _Bags:
    """Sparse training data that maps feature occurrences to words, words to instances, and instances to texts.

    Each instance is a sentence. Sentences with no vocabulary features are indistinguishable, so they are collapsed into
    one instance per text, with their count stored in `repeats`.
    """

    features: np.ndarray
    word_of_feature: np.ndarray
    instance_of_word: np.ndarray
    text_of_instance: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls, blocks: list[tuple[int, Sentences]], vocabulary: np.ndarray, n_texts: int
    ) -> _Bags:
        occurrences, n_words, n_sentences = [], 0, 0
        for _, block in blocks:
            word_idx, vocab_idx = block.occurrences(vocabulary)
            occurrences.append(
                (
                    vocab_idx,
                    n_words + word_idx,
                    n_sentences + block.sentence_of_word[word_idx],
                )
            )
            n_words = n_words + len(block.words)
            n_sentences = n_sentences + len(block.starts)
        features, words, sentences = map(np.concatenate, zip(*occurrences))
        _, first_occurrence, word_of_feature = np.unique(
            words, return_index=True, return_inverse=True
        )
        matched_idx, instance_of_word = np.unique(
            sentences[first_occurrence], return_inverse=True
        )
        text_idx = np.concatenate(
            [row_offset + block.text_of_sentence for row_offset, block in blocks]
        )
        text_of_instance = np.concatenate([text_idx[matched_idx], np.arange(n_texts)])
        repeats = np.concatenate(
            [
                np.ones(len(matched_idx)),
                np.bincount(np.delete(text_idx, matched_idx), None, n_texts),
            ]
        )
        return cls(
            features, word_of_feature, instance_of_word, text_of_instance, repeats
        )


def fit(sample: LabelledSample, seed: int = 0) -> SentenceModel:
    """Fit a sentence model by maximizing the noisy-OR likelihood of the document labels with a sparsity penalty.

    One toxic word is enough to explain a label, so another that always co-occurs with it would never be learned. Each
    step therefore applies 50% word dropout to the toxic texts. Positive labels left without evidence, through dropout
    or label noise, are absorbed by a leak term: a baseline toxicity probability shared by all texts during training.

    Weights are constrained to be non-negative, so benign words cannot cancel out a toxic one.
    """
    blocks = [
        (rows.start, Sentences.of(sample.texts[rows]))
        for rows in arrays.slice_by_size(
            pc.binary_length(sample.texts).to_numpy(), _BLOCK_BYTES
        )
    ] or [(0, Sentences.of(sample.texts))]
    (vocabulary, noise_ratio), n_texts = _select_toxic_features(
        blocks, sample.labels
    ), len(sample.labels)
    bags = _Bags.of(blocks, vocabulary, n_texts)
    instance_idx = bags.instance_of_word[bags.word_of_feature]
    text_idx = bags.text_of_instance
    dropout = _DROPOUT * sample.labels[text_idx[bags.instance_of_word]]

    weights = np.zeros(len(vocabulary))
    bias = np.array([-6.0])
    log_leak = np.array([-4.0])
    optimiser = Adam([weights, bias, log_leak])
    rng = np.random.default_rng(seed)
    # Labels that lose their evidence are easy to overfit, so weakly supported features get a much larger penalty.
    penalty = _PENALTY + noise_ratio**4
    for step in range(_STEPS):
        keep_mask = (rng.random(len(dropout)) >= dropout)[bags.word_of_feature]
        leak = np.exp(log_leak)
        logits = bias + np.bincount(
            instance_idx, keep_mask * weights[bags.features], len(text_idx)
        )
        hazard = (
            leak
            + np.bincount(text_idx, bags.repeats * np.logaddexp(0, logits), n_texts)
        ).clip(1e-9, 50)
        grad_hazard = sample.weights * np.where(sample.labels, -1 / np.expm1(hazard), 1)
        grad_logits = grad_hazard[text_idx] * bags.repeats * sigmoid(logits)
        grad_weights = np.bincount(
            bags.features, keep_mask * grad_logits[instance_idx], len(weights)
        ) + penalty / (1 + weights)
        gradients = [
            grad_weights,
            grad_logits.sum(keepdims=True),
            grad_hazard.sum() * leak,
        ]
        optimiser.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS)))
        weights.clip(0, out=weights)
    return SentenceModel(vocabulary[weights > 0], weights[weights > 0], float(bias[0]))


def _select_toxic_features(
    blocks: list[tuple[int, Sentences]], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are overrepresented in toxic texts, and a noise ratio for each.

    Features are ranked by log-likelihood ratio (LLR), counting each word once per text. Among n features, the largest
    LLR expected by chance is about log(n). The noise ratio is that value divided by the feature's own LLR.
    """
    counts = []
    for row_offset, sentences in blocks:
        text_idx = row_offset + sentences.text_of_sentence[sentences.sentence_of_word]
        features = sentences.features()
        _, unique_idx = np.unique(
            features[0] ^ arrays.splitmix64_mix(text_idx.astype(np.uint64)),
            return_index=True,
        )
        is_toxic = np.tile(labels[text_idx[unique_idx]].astype(np.int64), len(features))
        block_counts = pa.table(
            {
                "key": features[:, unique_idx].ravel(),
                "toxic": is_toxic,
                "clean": 1 - is_toxic,
            }
        )
        counts = [_sum_counts_by_key([*counts, block_counts])]
    keys, *class_counts = (column.to_numpy() for column in counts[0].columns)
    toxic_rate = (class_counts[0].sum() + 1) / (sum(map(np.sum, class_counts)) + 2)
    keys = keys[class_counts[0] >= 2]
    observed = np.stack([column[class_counts[0] >= 2] for column in class_counts])
    expected = np.outer([toxic_rate, 1 - toxic_rate], observed.sum(axis=0))
    llr = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    candidates = np.flatnonzero((observed[0] > expected[0]) & (llr > 1))
    ranked_idx = candidates[np.lexsort((keys[candidates], -llr[candidates]))]
    return keys[ranked_idx], np.log1p(len(keys)) / llr[ranked_idx]


def _sum_counts_by_key(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    return by_key.aggregate([("toxic", "sum"), ("clean", "sum")]).rename_columns(
        ["key", "toxic", "clean"]
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> SentenceModel:
    """Train on `labels` (`doc_id`, `label`: 1 for toxic), using a size-limited sample from `draw_stratified_sample`.

    If there are no toxic examples, every sentence gets the same small probability.
    """
    return fit(draw_stratified_sample(docs, labels, rows_per_label, bytes_per_label))


def score(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """Return each document's `doc_id`, toxicity `score` and flagged sentences (`offending`) in text order.

    A sentence is flagged if its own score reaches `threshold`. If the document reaches it but no single sentence does,
    the highest-scoring sentences are flagged instead. Each entry has `start` and `stop` offsets in UTF-8 bytes, a
    `score`, and the `sentence` text.

    Texts with no words, including null and empty ones, score 0. Every row is scored, including rows with null or
    duplicate ids. Empty input returns no rows, and extra columns are ignored.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_text_size(batches, _BLOCK_BYTES):
            sentences = Sentences.of(block["text"])
            logits = model.logits(sentences)
            text_idx = sentences.text_of_sentence
            doc_scores = noisy_or(logits, text_idx, len(block))
            sentence_scores = sigmoid(logits)
            max_scores = np.zeros(len(block))
            np.maximum.at(max_scores, text_idx, sentence_scores)
            is_flagged = (doc_scores[text_idx] >= threshold) & (
                sentence_scores >= np.minimum(max_scores, threshold)[text_idx]
            )
            flagged_spans = _build_sentence_spans(
                sentences, is_flagged, sentence_scores
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "score": doc_scores,
                    "offending": flagged_spans,
                }
            )

    span_type = "STRUCT<start: BIGINT, stop: BIGINT, score: DOUBLE, sentence: STRING>"
    return corpus.texts(docs).mapInArrow(
        score_partition, f"doc_id BIGINT, score DOUBLE, offending ARRAY<{span_type}>"
    )


def _build_sentence_spans(
    sentences: Sentences, mask: np.ndarray, scores: np.ndarray
) -> pa.Array:
    """Build one list of span structs per text for the sentences selected by `mask`."""
    starts = sentences.starts[mask]
    stops = sentences.stops[mask]
    text_idx = sentences.text_of_sentence[mask]
    sentence_bytes = arrays.to_binary_array(
        sentences.data[arrays.concat_ranges(starts, stops - starts)],
        arrays.lengths_to_offsets(stops - starts),
    )
    text_starts = sentences.text_offsets[text_idx]
    spans = pa.StructArray.from_arrays(
        [
            starts - text_starts,
            stops - text_starts,
            scores[mask],
            sentence_bytes.view(pa.string()),
        ],
        ["start", "stop", "score", "sentence"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(sentences.text_offsets))), spans
    )
