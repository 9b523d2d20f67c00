from collections import Counter

import pytest

import corpus_pipeline
from stopboard.storage.scratch import materialize
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df, create_df


def collect_stage_results(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    for input_rows, output_rows in zip(results, results[1:-1]):
        assert Counter(output_rows) <= Counter(input_rows)
    return results


def write_tables(spark, data_dir, rows):
    null_columns = (
        f"CAST(NULL AS STRING) AS {name}"
        for name in ("lang", "source", "epoch", "document")
    )
    create_documents_df(spark, rows).selectExpr("*", *null_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(4, None)], "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, plain_ids):
    raw, filtered, exact_deduped, near_deduped, mixed, packed = collect_stage_results(
        spark, medium_dir
    )
    assert (
        len(raw) > len(filtered) > len(exact_deduped) > len(near_deduped) > len(mixed)
    )
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    words_before, words_after = (
        sum(len(row.text.split()) + 1 for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after / words_before == pytest.approx(0.85, abs=0.05)
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    assert sum(row.length for row in packed) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


def test_handles_edge_case_rows_without_valid_labels(spark, tmp_path):
    raw, filtered, exact_deduped, near_deduped, mixed, packed = collect_stage_results(
        spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS)
    )
    assert (
        list(map(len, (raw, filtered, exact_deduped, near_deduped))) == [13, 13, 10, 9]
        and mixed[0].__fields__ == raw[0].__fields__
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
