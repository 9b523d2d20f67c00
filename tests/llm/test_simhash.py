import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from stopboard.llm import queries, simhash
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    generate_text,
    sort_rows,
)


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(count for h, count in hash_counts.items() if h >> bit & 1)
        > len(shingles)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(
        {fingerprint for _, fingerprint in doc_fingerprints},
        find_near_duplicate_pairs(
            [fingerprint for _, fingerprint in doc_fingerprints], 4
        ),
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_components_match_brute_force_on_edge_cases_and_chained_near_duplicates(spark):
    rng = random.Random(1)
    words = generate_text(rng, 60).split()
    rows = list(EDGE_CASE_ROWS)
    for i in range(40):
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((200 - i, " ".join(words)))
    actual = simhash.find_near_duplicates(
        create_documents_df(spark, rows), list_length=3
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(brute_force_dedup(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 10
    )


@pytest.mark.parametrize(
    "distance, list_length", [(0, 4), (1, 4), (3, 1024), (4, 5), (4, 1024), (7, 16)]
)
def test_spanning_edges_preserve_components_regardless_of_which_bits_differ(
    spark, distance, list_length
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, bit_positions, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, range(64), distance + i % 2)
            for i, centre in enumerate(centres)
        ),
    }
    # Add a skewed bucket of mostly dissimilar fingerprints, and a large cluster of near duplicates.
    fingerprints |= {rng.getrandbits(22) << 42 for _ in range(100)}
    fingerprints |= {
        flip_random_bits(centres[0], range(0, 64, 5), rng.randrange(6))
        for _ in range(200)
    }
    signed_fingerprints = [
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    ]
    edges = simhash.build_spanning_edges(
        create_df(spark, zip(signed_fingerprints), "fingerprint BIGINT"),
        distance,
        list_length,
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(
        signed_fingerprints, find_near_duplicate_pairs(signed_fingerprints, distance)
    )
    assert len(edges) < 2 * len(signed_fingerprints)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -8, 2**62]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_dedup(rows)
    )
    assert sort_rows(queries.near_copies(spark, small_dir).collect()) == sort_rows(
        expected
    )
