import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopboard.llm import queries, training_order
from stopboard.llm.feistel import Permutation
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_corpus_rows,
    create_documents_df,
    sort_rows,
)

ROWS = [*EDGE_CASE_ROWS, *generate_corpus_rows(700)]
SHARD_CONFIG = {"sequence_length": 500, "sequences_per_shard": 70}


@settings(deadline=None)
@given(st.integers(0, 1_100), st.integers())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = Permutation(size, key)
    indices = np.arange(size)
    slots = permutation.apply(indices)
    assert sorted(slots) == list(indices) == list(permutation.invert(slots))


def test_different_keys_produce_uncorrelated_permutations_on_large_domain():
    indices = np.arange(5_000)
    first_slots, second_slots = (
        Permutation(10**13, key).apply(indices) for key in (1, 2)
    )
    correlations = np.corrcoef(
        [indices, first_slots, second_slots, np.roll(first_slots, 1)]
    )
    assert first_slots.max() < 10**13 and np.abs(correlations - np.eye(4)).max() < 0.06


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "a folder"
    training_order.write_shards(
        create_documents_df(spark, ROWS), vocabulary, str(path), 7, **SHARD_CONFIG
    )
    return path


def test_all_documents_round_trip_through_shards(spark, folder, plain_ids):
    layout = training_order.ShardLayout.read(str(folder))
    shuffled_sequences = np.stack(list(training_order.read_sequences(str(folder))))
    token_stream = shuffled_sequences[
        layout.slots.apply(np.arange(layout.n_sequences))
    ].ravel()
    index_rows = spark.read.parquet(f"{folder}/documents").collect()
    actual = (
        (doc_id, token_stream[offset : offset + length].tolist())
        for doc_id, offset, length in index_rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, plain_ids(text)) for doc_id, text in ROWS
    )
    assert set(token_stream[layout.n_tokens :]) == {layout.pad_id}


def test_shards_have_fixed_stride_and_reads_resume_from_any_sequence(spark, folder):
    shard_sizes = [path.stat().st_size for path in sorted(folder.glob("shard-*.bin"))]
    assert len(shard_sizes) > 2 and set(shard_sizes[:-1]) == {70 * 500 * 2}
    all_sequences = [
        token_ids.tobytes() for token_ids in training_order.read_sequences(str(folder))
    ]
    for start in (1, 69, 70, 141, len(all_sequences)):
        assert [
            token_ids.tobytes()
            for token_ids in training_order.read_sequences(str(folder), start)
        ] == all_sequences[start:]
    scanned_rows = sorted(training_order.scan_shards(spark, str(folder)).collect())
    assert [row.ids for row in scanned_rows] == all_sequences and scanned_rows[71][
        :3
    ] == (71, 1, 1_000)


def test_shard_bytes_are_independent_of_partitioning_and_row_order(
    spark, vocabulary, folder, tmp_path
):
    training_order.write_shards(
        create_documents_df(spark, ROWS[::-1], 1),
        vocabulary,
        str(tmp_path),
        7,
        **SHARD_CONFIG,
    )
    assert all(
        path.read_bytes() == (tmp_path / path.name).read_bytes()
        for path in folder.glob("shard-*")
    )


def test_duplicate_rows_are_distributed_across_token_stream(
    spark, vocabulary, tmp_path
):
    rows = generate_corpus_rows(200) + [(None, "the same row")] * 100
    training_order.write_shards(
        create_documents_df(spark, rows), vocabulary, str(tmp_path), 7, **SHARD_CONFIG
    )
    ordered_rows = (
        spark.read.parquet(f"{tmp_path}/documents").orderBy("first_token").collect()
    )
    assert (
        np.reshape([row.doc_id is None for row in ordered_rows], (3, 100))
        .sum(axis=1)
        .min()
        > 20
    )


def test_write_shards_rejects_non_empty_directory(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        training_order.write_shards(
            create_documents_df(spark, []), vocabulary, str(folder), 7
        )


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        training_order.write_shards(
            create_documents_df(spark, []), vocabulary, str(tmp_path), 7
        ).n_shards
        == 0
    )
    assert training_order.scan_shards(spark, str(tmp_path)).isEmpty()


def test_job_lists_each_sequence_with_its_documents(spark, small_dir, plain_ids):
    rows = sorted(
        queries.training_shards(spark, small_dir).collect(),
        key=lambda row: row.sequence_no,
    )
    texts_by_id = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ordered_doc_ids = dict.fromkeys(doc_id for row in rows for doc_id in row.doc_ids)
    token_stream = np.concatenate(
        [plain_ids(texts_by_id[doc_id]) for doc_id in ordered_doc_ids]
    ).astype("<u2")
    sequences = np.pad(
        token_stream, (0, -len(token_stream) % 2048), constant_values=queries.END_ID
    ).reshape(-1, 2048)
    assert set(ordered_doc_ids) == set(texts_by_id) and [
        row.ids_crc32 for row in rows
    ] == list(map(zlib.crc32, sequences))
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
