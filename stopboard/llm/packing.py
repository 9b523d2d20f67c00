"""Pack documents into training sequences without splitting any document that fits in a single sequence.

Pieces are hash-partitioned into groups of a few thousand, so every group has the corpus's length distribution, and
each group is packed by bin completion. Most of a group's unused capacity is in its least-filled sequence, so these
sequences are pooled across groups and repacked.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.quoting import identifier
from stopboard.llm import arrays
from stopboard.llm.bin_completion import complete_bins
from stopboard.llm.draws import with_unique_hashes
from stopboard.storage.scratch import materialize

PIECES_PER_GROUP = 4096
MAX_FILLINGS = 4096

_GROUPS_PER_POOL = 64


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
    max_fillings: int = MAX_FILLINGS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, forming contiguous sequences of at most `capacity` tokens.

    `pieces` must have a `length` between 1 and `capacity`, as produced by `tokens.tokenize`; any other length raises an
    error. Existing `sequence_id` and `offset` columns are replaced and all others pass through. Drop large unneeded
    columns first, since they are shuffled. Duplicate rows are each packed and are distributed across groups like any
    other rows. Empty input returns no rows.

    Each group's search stops after `max_fillings` bin completions, with all pieces assigned and never more sequences
    than best-fit decreasing uses. Ties are broken by row hash, so the result is independent of partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length_check = F.assert_true(
        F.col("length").between(1, capacity),
        f"a piece's length must be 1 to {capacity}",
    ).isNull()
    hashable_cols = (
        identifier(name)
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    hashed_pieces = pieces.where(length_check).select(
        F.struct("*"), F.col("length").cast("long"), F.xxhash64(*hashable_cols)
    )
    items = materialize(hashed_pieces.toDF("piece", "length", "tie"))
    n_groups = max(1, -(-items.count() // group_pieces))
    n_labels = n_groups + n_groups // _GROUPS_PER_POOL + 1
    unassigned = (
        with_unique_hashes(items, "tie")
        .drop("file", "row")
        .selectExpr(
            "*",
            f"pmod(tie, {n_groups}L) AS label",
            "-1L AS sequence_id",
            "0L AS offset",
            "false AS in_emptiest",
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, max_fillings, n_labels)

    packed = unassigned.groupBy("label").applyInArrow(pack_group, unassigned.schema)
    if n_groups > 1:
        packed = materialize(packed)
        pooled = packed.where("in_emptiest").withColumn(
            "label", F.expr(f"{n_groups} + label DIV {_GROUPS_PER_POOL}")
        )
        packed = packed.where("NOT in_emptiest").union(
            pooled.groupBy("label").applyInArrow(pack_group, packed.schema)
        )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `doc_ids` and `offsets`. `packed` must include `ids`."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_group(
    group: pa.Table, capacity: int, max_fillings: int, n_labels: int
) -> pa.Table:
    """Pack one group's pieces, using any existing sequence assignment as the incumbent solution."""
    group = group.sort_by([("length", "ascending"), ("tie", "ascending")])
    lengths = group["length"].to_pylist()
    existing_bins = defaultdict(list)
    for sequence_id, length in zip(group["sequence_id"].to_pylist(), lengths):
        existing_bins[sequence_id].append(length)
    incumbent = None if -1 in existing_bins else list(existing_bins.values())
    bins = sorted(complete_bins(lengths, capacity, max_fillings, incumbent), key=sum)

    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    length_order = np.argsort(sizes, kind="stable")
    bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))[length_order]
    offsets = (
        arrays.lengths_to_offsets(sizes)[length_order]
        - arrays.lengths_to_offsets(list(map(sum, bins)))[bin_ids]
    )
    sequence_ids = bin_ids * n_labels + group["label"].to_numpy()
    assignments = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "in_emptiest": bin_ids == 0,
    }
    return pa.table(
        {name: assignments.get(name, group[name]) for name in group.column_names}
    )
