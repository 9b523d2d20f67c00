from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stopboard.session import WRITER_SETTINGS
from stopboard.sources import landed
from stopboard.storage import maintenance, scratch
from stopboard.storage.merge import MergeOnReadTable, compact_merge_logs
from stopboard.storage.store import INGEST_DATE, MART, STAGING, Store
from stopboard.storage.table import Table
from tests.rows import frame, values, create_file_count_probe_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)


def reopen_with_empty_catalog(store):
    """Reopen the store under a new prefix to simulate a session with an empty catalog."""
    return Store(store.spark, store.root, f"again_{store.prefix}")


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def with_failing_column(df):
    return df.repartition(1).withColumn(
        "n", F.expr("IF(n > 0, raise_error('broken model'), n)")
    )


@pytest.fixture
def dated(spark):
    return lambda *rows: frame(spark, "n BIGINT, day DATE", list(rows))


def test_append_evolves_schema_without_rewriting_files(spark, store):
    table = store.table(STAGING, "t")
    table.append(frame(spark, "a BIGINT, b STRING", [(1, "x")]))
    original_files = set(table.read().inputFiles())
    table.append(frame(spark, "c BOOLEAN, a BIGINT", [(True, 1)]))
    assert values(table.read(), "a", "b", "c") == [(1, None, True), (1, "x", None)]
    assert original_files < set(table.read().inputFiles())
    assert values(reopen_with_empty_catalog(store).read(STAGING, "t")) == values(
        table.read()
    )
    with pytest.raises(TypeError, match="a:bigint, not a:string"):
        table.append(frame(spark, "a STRING", [("1",)]))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_replace_preserves_existing_rows(store, dated, partition_by):
    table = store.table(MART, "t")
    table.replace(dated((1, MONDAY)), partition_by)
    table.replace(table.read().withColumn("n", F.col("n") + 1), partition_by)
    with pytest.raises(Exception, match="broken model"):
        table.replace(with_failing_column(dated((3, TUESDAY))), partition_by)
    assert (
        values(table.read())
        == values(reopen_with_empty_catalog(store).read(MART, "t"))
        == [(2, MONDAY)]
    )
    assert len(table.unused_folders()) == 2


def test_progress_is_read_from_latest_version(store, dated):
    table = store.table(MART, "t")
    for step in range(9):
        table.replace(dated(), progress={"step": step})
        assert table.progress() == {"step": step}


def test_replace_allows_schema_change(spark, store, dated):
    store.save(MART, "t", dated((1, MONDAY)))
    assert values(store.save(MART, "t", frame(spark, "n STRING", [("one",)]))) == [
        "one"
    ]


def test_replace_partitions_preserves_files_in_other_partitions(store, dated):
    table = store.table(MART, "t")
    table.replace(dated((1, MONDAY), (2, TUESDAY), (3, None)), "day")
    original_files = set(table.read().inputFiles())
    table.replace_partitions(dated((4, None), (5, WEDNESDAY)), "day", [TUESDAY])
    table.append(dated((6, WEDNESDAY)))

    expected = [(1, MONDAY), (4, None), (5, WEDNESDAY), (6, WEDNESDAY)]
    assert (
        values(table.read())
        == values(reopen_with_empty_catalog(store).read(MART, "t"))
        == expected
    )
    assert {
        "2025-03-03" in file for file in original_files & set(table.read().inputFiles())
    } == {True}
    assert all(uri_to_path(file).exists() for file in original_files)
    assert {uri_to_path(folder).name for folder in table.unused_folders()} == {
        "day=2025-03-04",
        "day=__HIVE_DEFAULT_PARTITION__",
    }


def test_append_to_emptied_partition_does_not_restore_deleted_rows(store, dated):
    table = store.table(MART, "t")
    table.replace(dated((1, MONDAY), (2, TUESDAY)), "day")
    table.replace_partitions(dated(), "day", [TUESDAY])
    table.append(dated((3, TUESDAY)))
    assert (
        values(table.read())
        == values(reopen_with_empty_catalog(store).read(MART, "t"))
        == [(1, MONDAY), (3, TUESDAY)]
    )


def test_reopen_recovers_from_crash_before_catalog_update(store, dated, monkeypatch):
    table = store.table(MART, "t")
    table.replace(dated((1, MONDAY)), "day")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_add_partitions", lambda *args: 1 / 0)
        table.replace_partitions(dated((2, TUESDAY)), "day", progress={"step": 4})
    reopened = Store(store.spark, store.root, store.prefix).table(MART, "t")
    assert (values(reopened.read()), reopened.progress()) == (
        [(1, MONDAY), (2, TUESDAY)],
        {"step": 4},
    )


def test_writes_to_managed_and_linked_tables_are_rejected(
    spark, store, dated, small_dir
):
    dated((1, MONDAY)).write.saveAsTable(store.table(MART, "managed").name)
    with pytest.raises(ValueError, match="managed table"):
        store.save_view(MART, "managed", "SELECT 1 AS n")
    with pytest.raises(ValueError, match="managed table"):
        store.save(MART, "managed", dated())
    assert values(store.read(MART, "managed")) == [(1, MONDAY)]

    store.link(
        STAGING,
        "sites",
        landed.path(small_dir, "transit_sites"),
        landed.TABLE_SCHEMAS["transit_sites"],
    )
    with pytest.raises(ValueError, match="linked table"):
        store.table(STAGING, "sites").append(landed.sites(spark, small_dir))


@pytest.mark.parametrize(
    ("layer", "name"), [("other", "t"), (MART, "../t"), (MART, "t; DROP")]
)
def test_invalid_layer_and_table_names_are_rejected(store, layer, name):
    with pytest.raises(ValueError):
        store.table(layer, name)


def test_upsert_is_append_only_and_log_compaction_preserves_results(store, dated):
    table = MergeOnReadTable(
        store, MART, "t", "SELECT n, max(day) AS day FROM {log} GROUP BY n", "day", "n"
    )
    table.upsert(dated((1, MONDAY), (2, TUESDAY)))
    original_files = set(table.log.read().inputFiles())
    table.upsert(dated((2, WEDNESDAY), (3, WEDNESDAY)), {"step": 1})
    with pytest.raises(Exception, match="broken model"):
        table.upsert(with_failing_column(dated((1, WEDNESDAY))), {"step": 2})
    expected = [(1, MONDAY), (2, WEDNESDAY), (3, WEDNESDAY)]
    assert values(table.read()) == expected and original_files < set(
        table.log.read().inputFiles()
    )
    compact_merge_logs(store)
    assert (
        values(table.log.read())
        == values(reopen_with_empty_catalog(store).read(MART, "t"))
        == expected
    )
    assert table.log.progress() == {"step": 1}


def test_reopen_completes_interrupted_append_with_progress(store, dated, monkeypatch):
    table = store.table(MART, "t")
    table.replace(dated((1, MONDAY)), "day")
    table.replace_partitions(dated((2, TUESDAY)), "day")
    table.append_with_progress(dated((3, TUESDAY), (4, None)), "day", {"step": 1})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_add_partitions", lambda *args: 1 / 0)
        table.append_with_progress(
            dated((5, TUESDAY), (6, WEDNESDAY)), "day", {"step": 2}
        )
    for reopened in (
        reopen_with_empty_catalog(store),
        Store(store.spark, store.root, store.prefix),
    ):
        assert values(reopened.read(MART, "t"), "n") == [1, 2, 3, 4, 5, 6]


def test_prefix_registered_to_another_root_is_rejected(spark, store, dated, tmp_path):
    store.save(MART, "t", dated((1, MONDAY)))
    other_store = Store(
        spark, str(tmp_path / "another 100% store"), f"other_{store.prefix}"
    )
    other_store.table(MART, "t").append(dated((2, MONDAY)))
    with pytest.raises(ValueError, match="another prefix"):
        Store(spark, other_store.root, store.prefix)
    assert [
        values(current_store.read(MART, "t"), "n")
        for current_store in (store, other_store)
    ] == [[1], [2]]


def test_views_and_links_are_restored_in_new_catalog_regardless_of_order(store, dated):
    dated((1, MONDAY)).write.parquet(f"{store.root}/elsewhere")
    store.link(STAGING, "z", f"{store.root}/elsewhere", "n BIGINT, day DATE")
    store.save(STAGING, "b", dated((9, MONDAY)))
    store.save_view(STAGING, "b", "SELECT n + 1 AS n FROM {staging}.z")
    store.save_view(STAGING, "a", "SELECT n + 1 AS n FROM {staging}.b")
    store.save_view(MART, "t", "SELECT 0 AS n")
    store.save(MART, "t", dated((4, MONDAY)))
    store.forget()
    assert not any(table.exists() for table in store.tables())
    assert [
        values(table.read(), "n") for table in reopen_with_empty_catalog(store).tables()
    ] == [[3], [2], [1], [4]]


def test_partitioned_append_writes_rows_without_buffering(spark, tmp_path):
    store = Store(spark.newSession(), str(tmp_path), "as_they_come_")
    table = store.table(STAGING, "raw")
    table.append(create_file_count_probe_df(store.spark, tmp_path, "day"), "day")
    assert values(table.read(), "count(*)", "max(n_begun)") == [(40_001, 2)]


def test_store_preserves_existing_session_writer_settings(spark):
    session = spark.newSession()
    for key in WRITER_SETTINGS:
        session.conf.set(key, "0")
    Store.fresh(session)
    assert {session.conf.get(key) for key in WRITER_SETTINGS} == {"0"}


def test_compaction_preserves_rows_and_splits_large_date_partitions(
    spark, store, odd_dir
):
    raw_df = landed.read_raw(spark, odd_dir)
    table = store.table(STAGING, "raw")
    table.append(raw_df.repartition(12))
    maintenance.compact(table, rows_per_file=150)
    assert values(table.read().drop(INGEST_DATE)) == values(raw_df)
    assert table.read().drop(INGEST_DATE).dtypes == raw_df.dtypes
    partition_stats = values(
        maintenance.files_per_date(table.read()), "n_rows", "n_files"
    )
    assert all(n_files == -(-n_rows // 150) for n_rows, n_files in partition_stats)

    compacted_files = set(table.read().inputFiles())
    maintenance.compact(table, rows_per_file=150)
    assert set(table.read().inputFiles()) == compacted_files


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, store, odd_dir, monkeypatch
):
    table = store.table(STAGING, "raw")
    table.append(landed.read_raw(spark, odd_dir))
    original_files = table.read().inputFiles()
    original_files_per_date = maintenance.files_per_date
    monkeypatch.setattr(
        maintenance,
        "files_per_date",
        lambda *args: original_files_per_date(*args).withColumn(
            "n_rows", F.col("n_rows") + 1
        ),
    )
    with pytest.raises(RuntimeError, match="keeps its old files"):
        maintenance.compact(table)
    assert table.read().inputFiles() == original_files


def test_purge_preserves_committed_rows_and_is_idempotent(
    spark, store, odd_dir, odd_rows
):
    store.save(
        STAGING,
        "raw",
        landed.read_raw(spark, odd_dir).withColumn(
            INGEST_DATE, F.col("_ingested_at").cast("date")
        ),
        INGEST_DATE,
    )
    store.save(STAGING, "raw__notices", landed.read_notices(spark, odd_dir))
    tables = store.family(STAGING, "raw")
    ledger_df = landed.ledger(spark, odd_dir)
    # The first call simulates a purge interrupted after the parent table.
    maintenance.purge_uncommitted({"raw": tables["raw"]}, ledger_df)
    maintenance.purge_uncommitted(tables, ledger_df)

    committed_load_ids = {row["load_id"] for row in odd_rows["load_ledger"]}
    expected_parents = [
        row
        for row in values(landed.read_raw(spark, odd_dir))
        if row[1] in committed_load_ids
    ]
    parent_ids = {row[0] for row in expected_parents}
    assert values(tables["raw"].read().drop(INGEST_DATE)) == expected_parents
    expected_notices = [
        row
        for row in values(landed.read_notices(spark, odd_dir))
        if row[1] in parent_ids and row[3] in committed_load_ids
    ]
    assert values(tables["raw__notices"].read()) == expected_notices
    assert values(
        maintenance.purge_uncommitted(tables, ledger_df), "sum(n_deleted)"
    ) == [0]


def test_scratch_space_uses_shared_root_and_cleans_up_only_its_own_files(spark, dated):
    retained_df = scratch.materialize(dated((1, MONDAY)))
    with scratch.scratch_space(spark) as materialize:
        [file, *_] = materialize(dated((2, MONDAY))).inputFiles()
        assert uri_to_path(file).is_relative_to(
            uri_to_path(scratch.get_scratch_root(spark))
        )
    assert not uri_to_path(file).exists()
    assert values(retained_df, "n") == [1]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared/stopboard"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session({}))
