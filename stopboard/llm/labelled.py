"""Shared classifier utilities: bounded stratified sampling of labelled texts and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.llm import corpus
from stopboard.operators.execution import union_all
from stopboard.storage.scratch import scratch_space


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with binary labels. `weights` have mean 1 and restore the corpus's class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1, with add-one smoothing."""
        return float(
            np.log(
                (self.weights @ self.labels + 1)
                / (self.weights @ (1 - self.labels) + 1)
            )
        )


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> LabelledSample:
    """Sample at most `rows_per_label` documents and `bytes_per_label` bytes of text for each `label`.

    Documents are selected by a hash of `doc_id`, so the sample is independent of partitioning. Labels other than 0
    and 1, and labels without a document, are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    texts = corpus.texts(docs)
    with scratch_space(docs.sparkSession) as checkpoint:
        valid_labels = checkpoint(
            labels.where("CAST(label AS DOUBLE) IN (0, 1)")
            .groupBy(F.expr(corpus.DOC_ID).alias("doc_id"))
            .agg(F.expr("max(CAST(label AS INT)) AS label"))
            .join(texts, "doc_id", "left_semi")
            .withColumn("draw", F.xxhash64("doc_id"))
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        sampled_ids = union_all(
            valid_labels.where(f"label = {label}").orderBy("draw").limit(rows_per_label)
            for label in (0, 1)
        )
        with_texts = texts.join(F.broadcast(sampled_ids), "doc_id")
        candidates = checkpoint(
            with_texts.groupBy("label", "draw").agg(F.max("text").alias("text"))
        )
        remaining_bytes = [bytes_per_label] * 2
        selected_hashes = ["NULL"]
        for doc_hash, label, size in sorted(
            candidates.select("draw", "label", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(f"{doc_hash}L")
        sample = (
            candidates.where(f"draw IN ({', '.join(selected_hashes)})")
            .toArrow()
            .sort_by("draw")
        )
    sample_labels = sample["label"].to_numpy()
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])[sample_labels]
        / np.bincount(sample_labels)[sample_labels]
    )
    return LabelledSample(
        sample["text"].combine_chunks(),
        sample_labels,
        weights * len(weights) / max(weights.sum(), 1),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._decays, self._steps = betas, 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - beta1**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - beta2**self._steps)) + 1e-8)
            )
