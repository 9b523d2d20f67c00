import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest

from stopboard.llm import duckdb_sql, exact_dedup, queries
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_corpus_rows,
    create_documents_df,
    sort_rows,
)
from tests.rows import get_physical_plan


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("table_bytes", [1, 3_000, exact_dedup.MAX_TABLE_BYTES])
def test_duplicate_groups_match_brute_force_regardless_of_spilling(spark, table_bytes):
    distinct_rows = generate_corpus_rows(120)
    duplicate_rows = [(1_000 + i, distinct_rows[i % 7 * (i % 2)][1]) for i in range(90)]
    rows = [
        *EDGE_CASE_ROWS,
        *distinct_rows,
        *duplicate_rows,
        (2_000, "one"),
        (2_001, "One "),
    ]
    actual_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, rows), table_bytes
    ).drop("text_hash")
    assert sort_rows(actual_df.collect()) == sort_rows(brute_force_dedup(rows))


def test_hash_table_compares_content_on_collision(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda content: 15)
    table = exact_dedup.ContentHashTable()
    assert table.fill(
        (exact_dedup.Entry(b"%d" % (i % 40), [i]) for i in range(120)), 2**20
    )
    assert [entry.members for entry in table.entries] == [
        [i, i + 40, i + 80] for i in range(40)
    ]


def test_splits_oversized_buckets_and_removes_spill_files(tmp_path, monkeypatch):
    table_sizes = []
    original_fill = exact_dedup.ContentHashTable.fill

    def spy_fill(table, *args, **kwargs):
        exhausted = original_fill(table, *args, **kwargs)
        table_sizes.append(len(table.entries))
        return exhausted

    monkeypatch.setattr(exact_dedup.ContentHashTable, "fill", spy_fill)
    entries = (exact_dedup.Entry(b"%1000d" % (i % 900), [i]) for i in range(1_800))
    merged = exact_dedup.merge_duplicates(entries, 10_000, str(tmp_path))
    assert sorted(sorted(entry.members) for entry in merged) == [
        [i, i + 900] for i in range(900)
    ]
    assert max(table_sizes) <= 10 and not list(tmp_path.iterdir())


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 3, 4, 5, 6, 7, 7, None, -8, 2**62]
    )


def test_drop_exact_duplicates_shuffles_each_join_side_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(
            exact_dedup.drop_exact_duplicates(
                create_documents_df(spark, EDGE_CASE_ROWS)
            )
        ).count("Exchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_duckdb(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(duckdb_sql.EXACT_DUPLICATES)
        actual_df = queries.exact_copies(spark, medium_dir)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())
