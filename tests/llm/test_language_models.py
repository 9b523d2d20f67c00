import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pyarrow as pa
import pytest

from stopboard.llm import ppm, queries, scoring, unigram
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_corpus_rows,
    create_documents_df,
    create_df,
)


def reference_ngrams(text, order):
    symbols = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [symbols[start : start + order + 1] for start in range(len(symbols) - order)]


def build_reference_ppm(training_texts, order):
    """Build a textbook PPMC scorer that tracks excluded symbols when escaping to shorter contexts."""
    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in training_texts for ngram in reference_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def compute_probability(ngram):
        excluded, escape_prob = set(), 1.0
        for symbol_counts in filter(
            None, (counts_by_context.get(ngram[start:-1]) for start in range(order + 1))
        ):
            denominator = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return escape_prob * symbol_counts[ngram[-1]] / denominator
            escape_prob *= len(symbol_counts) / denominator
            excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        log10(compute_probability(ngram)) for ngram in reference_ngrams(text, order)
    )


def build_reference_unigram(training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(log10((count + 1) / denominator) for count in token_counts),
        )

    return score


@pytest.mark.parametrize(
    "order, head, n_training",
    [(4, 10**6, 60), (2, 40, 60), (6, 0, 60), (0, 5, 60), (3, 9, 0)],
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, order, head, n_training
):
    rows = [
        *generate_corpus_rows(55),
        *EDGE_CASE_ROWS,
        *generate_corpus_rows(10, seed=1, first_id=500),
    ]
    training_df = create_documents_df(spark, rows[:n_training])
    training_texts = [text for _, text in rows[:n_training]]
    unigram_model = unigram.train(training_df, head)
    scored_rows = scoring.score(
        create_documents_df(spark, rows),
        words=unigram_model,
        bytes=ppm.train(training_df, order, head),
    ).collect()
    reference_unigram = build_reference_unigram(training_texts)
    reference_ppm = build_reference_ppm(training_texts, order)
    assert unigram_model.head.count() <= head
    assert_same_rows(
        (
            (
                row.doc_id,
                *row.words[:2],
                unigram_model.n_trained,
                row.words.log10,
                row.bytes.log10,
            )
            for row in scored_rows
        ),
        (
            (doc_id, *reference_unigram(text), reference_ppm(text))
            for doc_id, text in rows
        ),
    )


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    model = ppm.train(create_documents_df(spark, generate_corpus_rows(20)), order=3)
    ngram_rows = [
        (int.from_bytes(context) << 8 | byte,)
        for context in (b"ren", b"?en", b"???")
        for byte in range(256)
    ]
    probabilities_df = model.look_up(
        create_df(spark, ngram_rows, "key BIGINT")
    ).selectExpr("key DIV 256 AS context", "pow(10, log10) AS p")
    assert [
        total for _, total in probabilities_df.groupBy("context").sum("p").collect()
    ] == pytest.approx([1, 1, 1])


def test_ngram_extraction_is_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(ppm, "_GRAMS_PER_STEP", 3)
    texts = ["Ab", "", "a longer téxt", "x"]
    actual = [
        pair
        for ngrams, text_indices in ppm.cut_grams(pa.array(texts), 4)
        for pair in zip(text_indices, ngrams.to_pylist())
    ]
    assert actual == [
        (i, int.from_bytes(ngram))
        for i, text in enumerate(texts)
        for ngram in reference_ngrams(text, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert scoring.score(empty_df, bytes=ppm.train(empty_df)).isEmpty()


def test_job_trains_on_all_except_held_out_documents(spark, small_dir):
    texts_by_id = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts_by_id
    }
    training_texts = [
        text for doc_id, text in texts_by_id.items() if not is_held_out[doc_id]
    ]
    reference_unigram = build_reference_unigram(training_texts)
    reference_ppm = build_reference_ppm(training_texts, ppm.ORDER)
    assert_same_rows(
        queries.language_model_scores(spark, small_dir).drop("bits_per_byte").collect(),
        (
            (doc_id, is_held_out[doc_id], *reference_unigram(text), reference_ppm(text))
            for doc_id, text in texts_by_id.items()
        ),
    )
