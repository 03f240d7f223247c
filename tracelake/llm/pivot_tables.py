"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

A pivot is a reference fingerprint. By the triangle inequality, fingerprints within k bits of each other differ by at
most k in their distance to any pivot. Two sets of pivots are used, and neither introduces false negatives:

- *Grid pivots* partition the search. Each has two bits set, and a coordinate is the distance to it minus the distance
  to zero. Flipping a bit changes only one coordinate, so close fingerprints differ in at most k groups of coordinates.
  Each combination of matching groups defines a grid, and only fingerprints that share a grid cell are compared.
- *Filter pivots* are random. Within a cell, pairs are pruned by the maximum difference between their rows of the
  distance table, and the exact Hamming distance is computed only for the remaining candidates.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tracelake.llm.batches import rebatch_by_key
from tracelake.plans.joins import skew_aware_join

GRID_PIVOTS = (np.int64(0b11) << np.arange(0, 64, 2)).tolist()
FILTER_PIVOTS = np.random.default_rng(0).integers(0, 2**64, 24, dtype=np.uint64)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    agreeing_groups: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all close pairs of distinct `fingerprint`s.

    Increasing `agreeing_groups` produces more grids with sparser cells: at distance 2, three give 10 grids with about
    2**29 effective cells each, and six give 28 grids with 2**36. A cell with more than `slice_rows` rows is split into
    slices, and each pair of slices forms a separate tile, so task size is independent of cell size.
    """
    if not 0 <= max_distance <= len(GRID_PIVOTS) - agreeing_groups:
        raise ValueError(
            f"max_distance must be from 0 to {len(GRID_PIVOTS) - agreeing_groups}"
        )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            a, b = _to_star_edges(
                find_close_pairs(batch["tile"].to_numpy(), values, max_distance).view(
                    np.int64
                )
            )
            yield pa.record_batch({"a": a, "b": b})

    tiled_df = _assign_tiles(
        _assign_grid_cells(fingerprints, max_distance, agreeing_groups), slice_rows
    )
    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "a bigint, b bigint")
    )


def find_close_pairs(
    tiles: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of `values` that share a tile and differ in at most `max_distance` bits, with shape (2, n).

    Values are sorted by distance to the first pivot. Each is compared with its successors only while the difference
    in that distance is at most `max_distance`.
    """
    dists = np.bitwise_count(values[:, None] ^ FILTER_PIVOTS).astype(np.int8)
    order = np.lexsort((dists[:, 0], tiles))
    tiles = tiles[order]
    values = values[order]
    dists = dists[order]
    rows, matches = np.arange(len(values)), []
    for gap in count(1):
        rows = rows[rows + gap < len(values)]
        rows = rows[
            (tiles[rows + gap] == tiles[rows])
            & (dists[rows + gap, 0] - dists[rows, 0] <= max_distance)
        ]
        candidates = rows[
            np.abs(dists[rows + gap] - dists[rows]).max(axis=1) <= max_distance
        ]
        pairs = np.stack([values[candidates], values[candidates + gap]])
        matches.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])
        if not len(rows):
            return np.concatenate(matches, axis=1)


def _assign_grid_cells(
    fingerprints: DataFrame, max_distance: int, agreeing_groups: int
) -> DataFrame:
    coordinates = [
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in GRID_PIVOTS
    ]
    n_groups = max_distance + agreeing_groups
    groups = {
        f"group_{i}": xxhash64(*map(expr, coordinates[i::n_groups]))
        for i in range(n_groups)
    }
    cells = [
        xxhash64(lit(i), *grid)
        for i, grid in enumerate(combinations(groups, agreeing_groups))
    ]
    return fingerprints.withColumns(groups).select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )


def _assign_tiles(cells: DataFrame, slice_rows: int) -> DataFrame:
    oversized_cells = (
        cells.groupBy("cell")
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    n_slices = coalesce("slices", lit(1))
    slice_pairs = skew_aware_join(
        cells, oversized_cells, ["cell"], ["fingerprint"]
    ).select(
        "cell",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return slice_pairs.select(tile_id.alias("tile"), "fingerprint")


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `pairs` to star edges that link each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return nodes[parent][is_leaf], nodes[is_leaf]
