"""Find similarity edges in dense groups, such as light edits of a missing original.

Almost any two members could be similar and filters cannot prune them, so candidate pairs are never
materialized as rows. The probes (members that still need a match) are partitioned into tiles, as is
the whole group. Each task takes one tile of each kind, computes their intersection sizes by matrix
multiplication, and returns at most one edge per member.

In a large group, probes are first compared with only a few tiles. Those that join the group's
largest component stop probing. The rest must eventually be compared with the whole group, so the
number of cells is quadratic in the number of tiles when nearly all members just miss the threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from aislepulse.llm.arrays import Ragged, lengths_to_offsets
from aislepulse.llm.frames import salted_join
from aislepulse.llm.link_groups import find_connected_components, find_component_roots
from aislepulse.llm.tasks import Columns, map_groups
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import materialize

# A tile holds about TILE_SETS sets, or fewer if they would exceed TILE_SHINGLES shingles.
TILE_SETS = 1 << 10
TILE_SHINGLES = 1 << 19

_SHINGLE_BATCH_SIZE = 1 << 10


def find_dense_group_edges(
    entries: DataFrame, shingle_sets: DataFrame, threshold: Fraction, breadth: int
) -> tuple[DataFrame, bool]:
    """Return materialized (`doc_id`, `partner_id`) edges and whether the search was exhaustive.

    `entries` are the prefix filter's dense entries; `shingle_sets` has each document's `shingles`.
    A group's probes are compared with the whole group if they fit in `breadth` tiles, and otherwise
    with only that many of its tiles. Either way, work is at most `breadth` times the group size.
    """
    members = _assign_dense_groups(entries)
    tile_fraction = greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_SETS))
    grids = members.groupBy("crowd").agg(
        count("*").alias("count"),
        ceil(F.sum(when(col("seeks"), tile_fraction))).alias("rows"),
        ceil(F.sum(tile_fraction)).alias("columns"),
    )
    n_probed_tiles = when(col("rows") > breadth, breadth).otherwise(col("columns"))
    grids = materialize(grids.withColumn("met", n_probed_tiles))

    assignments = _assign_grid_cells(
        salted_join(members, grids, "crowd", "count", "doc_id")
    )
    cell_rows = assignments.join(shingle_sets, "doc_id").select(
        "doc_id", "shingles", inline("seats")
    )
    find_edges = partial(_find_edges_in_cell, threshold=threshold)
    edges = materialize(
        map_groups(cell_rows, "cell", find_edges, "doc_id long, partner_id long")
    )
    return edges, grids.where(col("met") < col("columns")).isEmpty()


def count_intersections(first: Ragged, second: Ragged) -> np.ndarray:
    """Return the intersection size of each set in `first` with each set in `second`.

    Frequent values are counted by matrix multiplication, and rare values pair by pair.
    """
    vocabulary = np.union1d(first.values, second.values)
    left = _build_inverted_index(first, vocabulary)
    right = _build_inverted_index(second, vocabulary)
    overlaps = np.zeros((len(first.lengths), len(second.lengths)), np.int64)
    pair_counts = left.lengths * right.lengths
    is_frequent = pair_counts * _SHINGLE_BATCH_SIZE > overlaps.size
    for batch in _batch_indices(is_frequent):
        rows, columns = map(
            _build_incidence_matrix,
            (left.take(batch), right.take(batch)),
            overlaps.shape,
        )
        overlaps += (rows.T @ columns).astype(np.int64)
    for batch in _batch_indices(~is_frequent & (pair_counts > 0)):
        rows = left.take(batch)
        columns = right.take(np.repeat(batch, rows.lengths))
        np.add.at(
            overlaps, (np.repeat(rows.values, columns.lengths), columns.values), 1
        )
    return overlaps


def _assign_dense_groups(entries: DataFrame) -> DataFrame:
    """Assign each `doc_id` a `crowd`: a connected component of shingles that share documents."""
    members = materialize(
        entries.groupBy("doc_id", "size").agg(
            F.max("seeks").alias("seeks"),
            F.min("shingle").alias("least"),
            collect_set("shingle").alias("listed"),
        )
    )
    components = find_connected_components(
        members.select("least", explode("listed"))
    ).toDF("least", "crowd")
    labeled = null_safe_join(members.drop("listed"), components, ["least"], "left")
    return materialize(
        labeled.withColumn("crowd", coalesce("crowd", "least")).drop("least")
    )


def _assign_grid_cells(members: DataFrame) -> DataFrame:
    """Assign each `doc_id` its grid cells (`seats`): a row as probe, a column as candidate."""
    row, column = (pmod(xxhash64("doc_id"), col(name)) for name in ("rows", "columns"))
    rows, columns = (sequence(lit(0), col(name) - 1) for name in ("rows", "met"))

    def make_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("crowd", row, column).alias("cell"), lit(is_probe).alias("seeks")
        )

    row_cells = when(
        col("seeks"), transform(columns, lambda j: make_cell(row, j, True))
    )
    column_cells = when(
        column < col("met"), transform(rows, lambda i: make_cell(i, column, False))
    )
    return members.select(
        "doc_id", flatten(array_compact(array(row_cells, column_cells))).alias("seats")
    )


def _find_edges_in_cell(cell: pa.Table, threshold: Fraction) -> Columns:
    sides = cell.filter(cell["seeks"]), cell.filter(pc.invert(cell["seeks"]))
    probes, candidates = (Ragged.from_arrow(side["shingles"]) for side in sides)
    num, denom = threshold.as_integer_ratio()
    size_sums = np.add.outer(probes.lengths, candidates.lengths)
    matches = np.nonzero(
        count_intersections(probes, candidates) * (num + denom) >= size_sums * num
    )
    endpoints = [
        side["doc_id"].to_numpy()[indices] for side, indices in zip(sides, matches)
    ]
    ids, roots = find_component_roots(np.stack(endpoints))
    return {"doc_id": ids[ids != roots], "partner_id": roots[ids != roots]}


def _build_inverted_index(sets: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Map each value in `vocabulary` to the indices of the sets that contain it."""
    order = np.argsort(sets.values)
    counts = np.bincount(
        np.searchsorted(vocabulary, sets.values[order]), minlength=len(vocabulary)
    )
    return Ragged(sets.owners[order], lengths_to_offsets(counts))


def _batch_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return np.split(
        indices, range(_SHINGLE_BATCH_SIZE, len(indices), _SHINGLE_BATCH_SIZE)
    )


def _build_incidence_matrix(holders: Ragged, n_sets: int) -> np.ndarray:
    matrix = np.zeros((len(holders.lengths), n_sets), np.float32)
    matrix[holders.owners, holders.values] = 1
    return matrix
