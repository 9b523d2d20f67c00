import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopboard.llm import packing, queries, tokens
from stopboard.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    waste_lower_bound,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_corpus_rows,
    create_documents_df,
    create_df,
    sort_rows,
)


def compute_min_bins(sizes, capacity):
    """Return the minimum bin count by dynamic programming over subsets, tracking (bins used, last bin's load)."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for n_bins, load, size in transitions
            )
        )
    return best[-1][0]


def group_by_sequence(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=10))
def test_bin_completion_is_optimal(sizes):
    bins = complete_bins(sizes, 30, 10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert len(bins) == compute_min_bins(sizes, 30)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng = random.Random(0)
    cases = ([rng.randint(18, 45) for _ in range(10)] for _ in range(600))
    hard_cases = [
        sizes
        for sizes in cases
        if len(best_fit_decreasing(sizes, 100)) > -(-sum(sizes) // 100)
    ]
    bin_counts = [len(complete_bins(sizes, 100, 10**6)) for sizes in hard_cases]
    assert bin_counts == [compute_min_bins(sizes, 100) for sizes in hard_cases]
    assert (
        sum(bin_counts)
        < sum(len(best_fit_decreasing(sizes, 100)) for sizes in hard_cases) - 20
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 31), max_size=9))
def test_waste_lower_bound_never_exceeds_optimal_waste(sizes):
    assert waste_lower_bound(sizes, 31) <= 31 * compute_min_bins(sizes, 31) - sum(sizes)


def test_skips_search_when_waste_bound_proves_incumbent_optimal(monkeypatch):
    # Each size-7 item needs its own bin, so 15 bins are required, although the total size implies only 12
    # and the large items only 10.
    sizes = [7] * 10 + [5] * 10
    monkeypatch.delattr("stopboard.llm.bin_completion._Stock.fillings")
    assert (
        waste_lower_bound(sizes, 10) == 30
        and len(complete_bins(sizes, 10, 10**6)) == 15
    )


def test_returns_incumbent_when_search_budget_is_exhausted():
    sizes = [5, 4, 4, 3, 2, 2]
    assert complete_bins(sizes, 10, 0) == best_fit_decreasing(sizes, 10)
    assert len(complete_bins(sizes, 10, 0, [[5, 3, 2], [4, 4, 2]])) == 2


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_across_word_cache_evictions(file, by_word):
    definition = tokens.Vocabulary.load(file, 1).definition
    rng = random.Random(0)
    encoder = tokens.Encoder(definition, remembered_words=150)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.by_word == by_word
    accents = "\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}"
    fragments = [
        *"aAJsÉßÿ'1.,!Σİ日🙂 \t\n\x01\x0b\x1c\x85\xa0\N{EM SPACE}",
        *accents,
        "'ll",
        " the ",
        "<|endoftext|>",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert (token_ids.tolist(), lengths.tolist()) == (
            list(chain(*expected)),
            list(map(len, expected)),
        )


def test_packed_sequences_contain_exactly_the_input_token_ids(
    spark, vocabulary, plain_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus_rows(60),
        (900, "a " * 255),
        (901, "a " * 256),
    ]
    packed_df = packing.pack_sequences(
        tokens.tokenize(create_documents_df(spark, rows), vocabulary, 256),
        256,
        group_pieces=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble(packed_df).collect()
    }
    actual = [
        (
            piece.doc_id,
            piece.piece,
            piece.start,
            sequences[sequence_id][piece.offset : piece.offset + piece.length].tolist(),
        )
        for sequence_id, pieces in group_by_sequence(packed_df.collect(), 256).items()
        for piece in pieces
    ]
    expected = [
        (doc_id, start // 256, start, token_ids[start : start + 256])
        for doc_id, token_ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(token_ids), 256)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packing_many_groups_has_low_waste_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 400), "old", "mine") for i in range(3_000)]
    pieces_df = create_df(
        spark, rows, "id INT, length INT, offset STRING, label STRING"
    ).selectExpr("*", "map(id, 1) AS tags")
    first_result, second_result = (
        packing.pack_sequences(
            pieces_df.repartition(n_partitions), 1_000, group_pieces=100
        ).collect()
        for n_partitions in (1, 5)
    )
    assert sort_rows(first_result) == sort_rows(second_result) and {
        row.label for row in first_result
    } == {"mine"}
    assert (
        len(first_result) == len(rows)
        and len(group_by_sequence(first_result, 1_000))
        <= sum(row[1] for row in rows) / 1_000 + 4
    )


def test_duplicate_rows_are_distributed_across_groups(spark, monkeypatch):
    def complete_bins_with_size_limit(sizes, *args):
        if len(sizes) > 400:
            raise MemoryError(len(sizes))
        return complete_bins(sizes, *args)

    monkeypatch.setattr(packing, "complete_bins", complete_bins_with_size_limit)
    input_dfs = (
        spark.range(0, 3_000, 1, n_partitions).selectExpr("100 AS length")
        for n_partitions in (1, 5)
    )
    first_result, second_result = (
        packing.pack_sequences(df, 1_000, group_pieces=100).collect()
        for df in input_dfs
    )
    assert (
        sort_rows(first_result) == sort_rows(second_result)
        and len(first_result) == 3_000
        and len(group_by_sequence(first_result, 1_000)) == 300
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="must be 1 to 10"):
        packing.pack_sequences(create_df(spark, [(length,)], "length INT"), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).isEmpty()


def test_job_reaches_sequence_count_lower_bound(spark, small_dir, plain_ids):
    rows = queries.packed_sequences(spark, small_dir).collect()
    token_ids_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids_by_doc[row.doc_id][row.start :][:4096], "<u4")
        )
    assert sum(row.length for row in rows) == (
        total_tokens := sum(map(len, token_ids_by_doc.values()))
    )
    assert len(group_by_sequence(rows, 4096)) == -(-total_tokens // 4096)
