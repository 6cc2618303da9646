"""Resolve candidate groups into components of verified duplicates without enumerating all pairs.

Two items are in the same component if a path of verified links joins them, so pairs that are
already connected need no comparison, and only a spanning forest is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_key
from orderloom.runtime.scratch import materialize, materialize_measuring

TILE_BYTES = 8 << 20
LINKS_PER_TASK = 1 << 20
# Unconnected members are replicated per tile, so past this count tiles grow up to TILE_BYTES.
_SMALL_TILES = 16
_TILES_PER_TASK = 16
_TABLES_PER_TASK = 4
_PAIRS_AT_ONCE = 1 << 19
_WAVE_GROWTH = 8

#: Given a table of items, returns a predicate that compares one row against several others.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
#: Given a table of items, returns a vectorized predicate that compares many row pairs at once.
PairMatcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_verified_components(
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher | PairMatcher,
    tile_bytes: int = TILE_BYTES,
    *,
    by_pairs: bool = False,
) -> DataFrame:
    """Return ``(node, root)`` for the components formed by matching pairs that share a group.

    ``members`` has ``group``, ``node``, the item's ``size`` in bytes and its ``oddness``, and
    ``items`` has ``node`` plus the columns ``matcher`` reads. Root nodes have no output row.

    Each group is split into tiles of bounded size, and the pivot (lowest ``oddness``) is replicated
    to all of them. This connects a duplicate cluster of any size in linear time. Members outside
    their group's largest component then probe every tile, so no link is missed, and each cross-tile
    pair is compared at most once. Lower ``tile_bytes`` to spread costly matching over more tasks.
    With ``by_pairs`` the matcher is a ``PairMatcher``, and one call handles many groups.
    """
    tile_bytes = min(tile_bytes, TILE_BYTES)

    def find_links(
        cells: DataFrame, search: Callable, n_bytes: int | None
    ) -> DataFrame:
        n_tasks = (n_bytes or 0) // min(_TILES_PER_TASK * tile_bytes, TILE_BYTES)
        return _link_cells(cells, items, matcher, None if by_pairs else search, n_tasks)

    groups = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        bit_xor(xxhash64("node")).alias("roster"),
        min_by("node", "oddness").alias("pivot"),
        _n_tiles(tile_bytes).alias("n_tiles"),
    )
    distinct_groups = first_per_key(
        groups.filter("n_members > 1"), ["roster", "n_members"], "`group`"
    )
    group_members, metrics = materialize_measuring(
        lookup_join(members, distinct_groups, "group").select(
            "group", "node", "size", "pivot", "n_tiles"
        ),
        size=F.sum("size"),
        n_tiles=F.max("n_tiles"),
    )
    tiles = when(col("node") == col("pivot"), _all_tiles("n_tiles")).otherwise(
        _assigned_tile("n_tiles")
    )
    cells = group_members.withColumn("tile", explode(tiles)).select(
        xxhash64("group", "tile").alias("cell"), "node"
    )
    components = connected_components(
        find_links(cells, _spanning_links, metrics["size"])
    )
    if (metrics["n_tiles"] or 0) <= 1:
        return components
    cells, metrics = materialize_measuring(
        _assign_cross_tile_cells(group_members, components, tile_bytes),
        size=F.sum("size"),
    )
    return connected_components(
        components.unionByName(find_links(cells, _cross_tile_links, metrics["size"]))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Bounded partitions of the links are first contracted to stars, which saves most iterations.
    """
    links, metrics = materialize_measuring(links, n_links=F.count("*"))
    n_partitions = metrics["n_links"] // LINKS_PER_TASK + 1

    def contract(table):
        return pa.table(
            contract_to_stars(table["node"].to_numpy(), table["root"].to_numpy())
        )

    partitioned = links.withColumn(
        "portion", pmod(xxhash64("node", "root"), lit(n_partitions))
    )
    contracted = partitioned.groupBy("portion").applyInArrow(
        contract, "node long, root long"
    )
    if n_partitions == 1:
        return materialize(contracted)
    return find_connected_components(contracted, "node", "root")


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the links to star graphs, linking each ``node`` to the smallest in its component."""
    nodes, inverse = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = inverse.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}


def _assign_cross_tile_cells(
    group_members: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Replicate unconnected members of multi-tile groups to the other tiles as probe rows.

    ``is_stray`` marks members outside the group's largest component; ``is_guest`` marks probe rows.
    """
    labeled = lookup_join(
        group_members.filter("n_tiles > 1"), components, "node", "left"
    )
    labeled = materialize(labeled.withColumn("root", coalesce("root", "node")))
    largest = first_per_key(
        labeled.groupBy("group", "root").count(), ["`group`"], "count DESC, root"
    )
    labeled = lookup_join(
        labeled, largest.select("group", col("root").alias("main")), "group"
    )
    labeled = labeled.withColumn("is_stray", col("root") != col("main"))
    unconnected = labeled.filter("is_stray")
    probe_tile_counts = unconnected.groupBy("group").agg(
        _n_tiles(tile_bytes).alias("n_parties")
    )
    cell = xxhash64("group", "tile", "party").alias("cell")

    def assign_cells(
        rows: DataFrame, tiles: Column, probe_tiles: Column, is_probe: bool
    ) -> DataFrame:
        return (
            lookup_join(rows, probe_tile_counts, "group")
            .withColumn("tile", explode(tiles))
            .withColumn("party", explode(probe_tiles))
            .select(
                cell,
                "node",
                "root",
                "size",
                "is_stray",
                lit(is_probe).alias("is_guest"),
            )
        )

    targets = assign_cells(
        labeled, _assigned_tile("n_tiles"), _all_tiles("n_parties"), is_probe=False
    )
    other_tiles = array_except(_all_tiles("n_tiles"), _assigned_tile("n_tiles"))
    return targets.unionByName(
        assign_cells(
            unconnected, other_tiles, _assigned_tile("n_parties"), is_probe=True
        )
    )


def _link_cells(
    cells: DataFrame,
    items: DataFrame,
    matcher: Callable,
    search: Callable | None,
    n_tasks: int,
) -> DataFrame:
    """Return a spanning forest of the links in each cell, batching several cells per Arrow table.

    ``search`` runs on one cell at a time. If it is None, a table's cells are searched together.
    """

    def link_table(table):
        table = table.sort_by("cell")
        nodes = table["node"].to_numpy()
        is_linked = matcher(table)
        if search is None:
            return pa.table(contract_to_stars(*_links_in_waves(table, is_linked)))
        pairs = [
            pair
            for start, length in zip(*find_runs(table["cell"].to_numpy()))
            for pair in search(table, np.arange(start, start + length), is_linked)
        ]
        return pa.table(
            contract_to_stars(*nodes[np.array(pairs, np.int64).reshape(-1, 2).T])
        )

    # This stage is CPU-heavy for its input size, so AQE must not coalesce its partitions.
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_tasks)
    table_id = pmod("cell", lit(n_tasks * (_TABLES_PER_TASK if search else 1)))
    cell_items = lookup_join(cells, items, "node").withColumn("table", table_id)
    shuffle_partitions = int(
        cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = cell_items.repartition(
        min(n_tasks, max(parallelism, shuffle_partitions)), "table"
    )
    return partitioned.groupBy("table").applyInArrow(link_table, "node long, root long")


def _spanning_links(
    _: pa.Table, waiting: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest, comparing each visited row with the unvisited rows in ``waiting``."""
    while len(waiting) > 1:
        stack, waiting = [waiting[0]], waiting[1:]
        while stack and len(waiting):
            row = stack.pop()
            is_match = is_linked(row, waiting)
            neighbors, waiting = waiting[is_match].tolist(), waiting[~is_match]
            stack += neighbors
            yield from ((row, neighbor) for neighbor in neighbors)


def _cross_tile_links(
    table: pa.Table,
    rows: np.ndarray,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Compare each probe row with the target rows of other components.

    If both rows are outside the largest component, only the smaller node probes the other.
    """
    nodes, roots, is_unconnected, is_probe = (
        table[name].take(rows).to_numpy()
        for name in ("node", "root", "is_stray", "is_guest")
    )
    for probe in np.flatnonzero(is_probe):
        is_candidate = (
            ~is_probe
            & (roots != roots[probe])
            & (~is_unconnected | (nodes > nodes[probe]))
        )
        targets = np.flatnonzero(is_candidate)
        if len(targets) and len(
            targets := targets[is_linked(rows[probe], rows[targets])]
        ):
            matched_roots, first_indices = np.unique(roots[targets], return_index=True)
            roots = np.where(np.isin(roots, matched_roots), roots[probe], roots)
            yield from (
                (rows[probe], target) for target in rows[targets[first_indices]]
            )


def _links_in_waves(
    table: pa.Table, are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return link endpoints with the connectivity of ``_spanning_links`` or ``_cross_tile_links``.

    In each round, a few rows per cell probe the rows of other components. The first round has one
    probe per cell and later ones more, so a cluster is connected before most pairs are compared.
    """
    is_cross_tile = "is_guest" in table.column_names
    node_ids, components = np.unique(
        table["root" if is_cross_tile else "node"], return_inverse=True
    )
    cells = table["cell"].to_numpy()
    roots = np.arange(len(node_ids))
    if is_cross_tile:
        pending, targets, starts, counts = _cross_tile_probe_ranges(table)
    else:
        pending, starts, counts = np.tile(np.arange(len(cells)), (3, 1))
    probes_per_cell = 1
    while True:
        if not is_cross_tile:
            targets, starts[targets], counts[targets] = _member_probe_ranges(
                pending, cells, components
            )
            pending = targets
        n_pairs = counts[pending] * (
            concat_ranges(0, find_runs(cells[pending])[1]) < probes_per_cell
        )
        if not n_pairs.any():
            return node_ids, node_ids[roots]
        in_batch = lengths_to_offsets(n_pairs)[:-1] < _PAIRS_AT_ONCE
        probes = pending[in_batch & (n_pairs > 0)]
        pending = pending[~in_batch | (n_pairs == 0)]
        probes_per_cell *= _WAVE_GROWTH if in_batch.all() else 1
        left = np.repeat(probes, counts[probes])
        right = targets[concat_ranges(starts[probes], counts[probes])]
        is_candidate = components[left] != components[right]
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = are_linked(left, right)
        merged = contract_to_stars(
            components[left[is_match]], components[right[is_match]]
        )
        root_map = roots.copy()
        root_map[merged["node"]] = merged["root"]
        components = root_map[components]
        roots = root_map[roots]


def _member_probe_ranges(
    rows: np.ndarray, cells: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rows with each cell's largest component last, and their ranges of later components."""
    labels = components[rows]
    rows = rows[np.lexsort((labels, np.bincount(labels)[labels], cells[rows]))]
    starts = _run_ends(cells[rows], components[rows])
    ends = _run_ends(cells[rows])
    return rows, starts, ends - starts


def _cross_tile_probe_ranges(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the probe rows, the target rows, and each row's range of targets.

    If both rows are outside the largest component, only the smaller node probes the other.
    """
    cells, nodes, is_unconnected, is_probe = (
        table[name].to_numpy() for name in ("cell", "node", "is_stray", "is_guest")
    )
    rows = np.lexsort((nodes, ~is_unconnected, cells))
    target_offsets = lengths_to_offsets(~is_probe[rows])
    positions = np.argsort(rows)
    starts = target_offsets[positions]
    ends = target_offsets[_run_ends(cells[rows])[positions]]
    return rows[is_probe[rows]], rows[~is_probe[rows]], starts, ends - starts


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(*columns)
    return np.repeat(starts + sizes, sizes)


def _n_tiles(tile_bytes: int) -> Column:
    n_small_tiles = least(F.sum("size") / tile_bytes, lit(_SMALL_TILES - 1))
    return floor(greatest(n_small_tiles, F.sum("size") / TILE_BYTES)) + 1


def _assigned_tile(count: str) -> Column:
    return array(pmod(xxhash64("node"), count))


def _all_tiles(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)
