import random

import numpy as np
import pyarrow as pa
import pytest

from stopboard.llm import labelled, quality, queries, toxicity
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_corpus_rows,
    create_documents_df,
    create_df,
    generate_text,
)

# Synthetic insults.
INSULTS = ["zorblat", "zorblats", "quxxer", "grumph"]


def make_sample(texts, labels):
    return labelled.LabelledSample(
        pa.array(texts, pa.string()), np.array(labels, int), np.ones(len(labels))
    )


def generate_corrupted_text(rng):
    """Generate synthetic low-quality text with junk separators between the words."""
    return rng.choice([" | ", "!! ", "### "]).join(
        generate_text(rng, rng.randint(2, 8)).split()
    )


@pytest.fixture(scope="module")
def network():
    rng = random.Random(0)
    texts = [
        generate_corrupted_text(rng) if i % 2 else generate_text(rng, rng.randint(1, 8))
        for i in range(200)
    ]
    return quality.fit(make_sample(texts, [1, 0] * 100), steps=60)


@pytest.fixture(scope="module")
def sentence_model():
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 4)} {'' if i % 3 else rng.choice(INSULTS)} {generate_text(rng, i % 9 + 1)}"
        for i in range(900)
    ]
    return toxicity.fit(make_sample(texts, [1, 0, 0] * 300))


def test_stratified_sample_respects_limits_and_ignores_invalid_labels(spark):
    rows = generate_corpus_rows(90)
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows] + [
        (102, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    labels_df = create_df(spark, label_rows, "doc_id BIGINT, label INT")
    sample = labelled.draw_stratified_sample(docs_df, labels_df, 10, 10**6)
    assert np.bincount(sample.labels).tolist() == [
        10,
        10,
    ] and sample.weights @ sample.labels == pytest.approx(20 / 3)
    capped_texts = labelled.draw_stratified_sample(
        docs_df.repartition(3), labels_df, 10, 1_500
    ).texts.to_pylist()
    assert (
        set(capped_texts) < set(sample.texts.to_pylist())
        and 0 < len("".join(capped_texts).encode()) <= 3_000
    )


@pytest.mark.parametrize("length", [5, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_sliding_window(length):
    text = random.Random(length).randbytes(length)
    chunks, offsets = quality.split_into_chunks(pa.array([b"", text]))
    text_chunks = [chunk.tobytes() for chunk in chunks[offsets[1] :]]
    assert offsets[1] == 1 and all(
        any(text[start : start + 5] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = quality.ByteNetwork.untrained(rng).parameters
    weights = [rng.normal(0, 0.2, param.shape) for param in initial_params]
    texts = pa.array([text for _, text in generate_corpus_rows(3)] + [""])
    labels = np.array([1, 0, 1, 0])

    def compute_loss(param_index, delta):
        perturbed_weights = [
            param + delta if i == param_index else param
            for i, param in enumerate(weights)
        ]
        return -np.log(
            np.abs(1 - labels - quality.ByteNetwork(*perturbed_weights).predict(texts))
        ).sum()

    for param_index, gradient in enumerate(
        quality.ByteNetwork(*weights).gradients(texts, labels)
    ):
        delta = rng.normal(0, 1e-8, gradient.shape)
        assert (
            compute_loss(param_index, delta) - compute_loss(param_index, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_quality_score_uses_full_text(network):
    rng = random.Random(1)
    prefix = generate_text(rng, 40)
    clean_score, corrupted_score = network.predict(
        pa.array(
            [
                prefix + generate_text(rng, 900),
                prefix + " ".join(generate_corrupted_text(rng) for _ in range(200)),
            ]
        )
    )
    assert clean_score > 0.9 > 0.1 > corrupted_score


def test_quality_score_depends_only_on_text_for_edge_case_rows(spark, network):
    rows = [*EDGE_CASE_ROWS, (50, generate_corrupted_text(random.Random(2)))]
    docs_df = create_documents_df(spark, rows)
    expected = [network.predict(pa.array([text or ""]))[0] for _, text in rows]
    assert [
        score for _, score in quality.score(docs_df, network).collect()
    ] == pytest.approx(expected)
    filtered_rows = quality.filter_by_quality(docs_df, network, 0.3).collect()
    assert (
        filtered_rows
        == [row for row, score in zip(docs_df.collect(), expected) if score >= 0.3]
        and expected[-1] < 0.3
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, sentence_model
):
    rng = random.Random(3)
    toxic_text = f"{generate_text(rng, 300)} Ä “ZORBLATTED” kalo! {generate_text(rng, 300)}\ngrumph"
    rows = [(1, generate_text(rng, 100)), (2, toxic_text)]
    clean_row, toxic_row = toxicity.score(
        create_documents_df(spark, rows, 1), sentence_model
    ).collect()
    assert clean_row.score < 0.1 and not clean_row.offending and toxic_row.score > 0.9
    assert [span.sentence for span in toxic_row.offending] == [
        "Ä “ZORBLATTED” kalo!",
        "grumph",
    ]
    assert all(
        toxic_text.encode()[span.start : span.stop].decode() == span.sentence
        for span in toxic_row.offending
    )


def test_learns_insult_that_always_cooccurs_with_another():
    rng = random.Random(4)
    texts = [generate_text(rng, 6) for _ in range(600)]
    for i in range(0, 600, 3):
        texts[i] += f" Zorblat. {generate_text(rng, 2)} {'Grumph.' if i % 2 else ''}"
    model = toxicity.fit(make_sample(texts, [1, 0, 0] * 200))
    rare_logit, common_logit, clean_logit = model.logits(
        toxicity.Sentences.of(pa.array(["Kalo grumph.", "Mi zorblat.", "Kalo mi."]))
    )
    assert rare_logit > 0 and common_logit > 0 > clean_logit


def test_learns_every_insult_in_large_vocabulary():
    # Synthetic insults with no shared stems, so each one needs its own feature.
    insults = [f"{i:04d}zorblat" for i in range(2_500)]
    texts = [f"Kalo {insult}." for insult in insults] * 8 + [
        "Kalo mi ren ta vu sel no pri."
    ] * 20_000
    model = toxicity.fit(make_sample(texts, [1] * 20_000 + [0] * 20_000))
    clean_logit, *toxic_logits = model.logits(
        toxicity.Sentences.of(pa.array([f"Kalo {word}." for word in ["mi", *insults]]))
    )
    assert min(toxic_logits) > 0 > clean_logit


def test_label_noise_does_not_cause_false_positives():
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 6)} {'' if i % 6 else 'Zorblat.'}" for i in range(900)
    ]
    model = toxicity.fit(
        make_sample(texts, [i % 6 == 0 or i % 45 == 1 for i in range(900)])
    )
    assert (
        model.logits(toxicity.Sentences.of(pa.array([generate_text(rng, 2_000)]))).max()
        < 0
    )


def test_document_toxicity_is_noisy_or_of_sentence_scores(spark, sentence_model):
    sentences = ["Kalo mi.", "Zorb ta.", "Vu sel."]
    docs_df = create_documents_df(spark, enumerate([*sentences, " ".join(sentences)]))
    *sentence_scores, document_score = (
        row.score for row in toxicity.score(docs_df, sentence_model).collect()
    )
    assert document_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def test_toxicity_score_handles_edge_case_rows(spark, sentence_model):
    actual = toxicity.score(
        create_documents_df(spark, EDGE_CASE_ROWS), sentence_model
    ).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in actual[:3]] == [0, 0, 0] and all(
        0 < row.score < 0.1 for row in actual[3:]
    )


def test_empty_input_produces_neutral_models_and_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    labels_df = create_df(spark, [], "doc_id BIGINT, label INT")
    quality_model = quality.train(empty_df, labels_df)
    toxicity_model = toxicity.train(empty_df, labels_df)
    assert (
        quality.score(empty_df, quality_model).isEmpty()
        and toxicity.score(empty_df, toxicity_model).isEmpty()
    )
    assert quality_model.predict(pa.array(["any text"])) == pytest.approx(
        [0.5]
    ) and not len(toxicity_model.vocabulary)


@pytest.mark.parametrize(
    "job, column",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_job_separates_classes_on_held_out_documents(spark, large_dir, job, column):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = job(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy(column).avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.85


def test_training_labels_exclude_held_out_documents(spark):
    labels_df = spark.range(500).selectExpr(
        "id AS doc_id", "CAST(crc32(CAST(id AS STRING)) % 5 = 0 AS INT) AS toxic"
    )
    assert {
        row.label for row in queries.get_training_labels(labels_df, "toxic").collect()
    } == {0}
