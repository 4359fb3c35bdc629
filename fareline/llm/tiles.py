"""Similarity search within cells of candidate sets, split into tiles of bounded size.

A large cell is hash-partitioned into parts, and a tile pairs a part with itself or another part.
A *route* replicates a ``node`` in a given ``cell`` and ``part`` to the tiles that pair its part
with parts ``first`` through ``last``. Its ``root`` is a node already known to be in the same
connected component.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import from_binary
from fareline.llm.divide_skip import InvertedIndex
from fareline.llm.frames import bucket, skew_join_totals
from fareline.llm.shingles import Shingling

# Above this size, a cell's part count and part size both scale with the square root of its size.
_MAX_SINGLE_PART_NODES = 64


def _num_parts(condition: Column, shingles_per_part: int) -> Column:
    """Return the number of parts needed for the cell members that match ``condition``."""
    num_nodes = F.count_if(condition)
    num_shingles = F.sum(F.col("n_shingles") * condition.cast("int"))
    parts_for_runtime = F.sqrt(num_nodes / _MAX_SINGLE_PART_NODES)
    parts_for_memory = F.least(num_shingles / shingles_per_part, num_nodes)
    return F.ceil(F.greatest(parts_for_runtime, parts_for_memory))


def _build_routes(members: DataFrame, part: Column, last_part: Column) -> DataFrame:
    route_cols = part.alias("part"), F.lit(0).alias("first"), last_part.alias("last")
    return members.select("cell", "node", "root", "earlier_cells", *route_cols)


def route_to_all_parts(members: DataFrame, shingles_per_part: int) -> DataFrame:
    """Build routes so that every pair of members in a cell shares a tile."""
    num_parts = _num_parts(F.lit(True), shingles_per_part).alias("parts")
    with_num_parts = skew_join_totals(
        members, members.groupBy("cell").agg(num_parts), "cell"
    )
    return _build_routes(
        with_num_parts, bucket(F.col("parts"), "node"), F.col("parts") - 1
    )


def route_to_adjacent_parts(routes: DataFrame) -> DataFrame:
    """Restrict routes to tiles that pair a part with itself or an adjacent part."""
    part = F.col("part")
    return routes.withColumns(
        {"first": F.greatest("first", part - 1), "last": F.least("last", part + 1)}
    )


def route_unconnected_members(members: DataFrame, shingles_per_part: int) -> DataFrame:
    """Build routes for members that ``route_to_adjacent_parts`` may have left unconnected.

    Members with the most frequent root (``crowd``) form the cell's largest component. Their parts
    are paired with the remaining parts, but not with each other. Cells with one or two parts are
    skipped because all their pairs are already covered.
    """
    root_counts = members.groupBy("cell", "root").count()
    top_root = F.max(F.struct("count", "root"))["root"].alias("crowd")
    with_top_root = skew_join_totals(
        members, root_counts.groupBy("cell").agg(top_root), "cell"
    )
    in_largest = F.col("root") == F.col("crowd")
    part_counts = with_top_root.groupBy("cell").agg(
        _num_parts(F.lit(True), shingles_per_part).alias("parts"),
        _num_parts(in_largest, shingles_per_part).alias("inner"),
        _num_parts(~in_largest, shingles_per_part).alias("outer"),
    )
    inner, outer = F.col("inner"), F.col("outer")
    unresolved = skew_join_totals(
        with_top_root, part_counts.filter((F.col("parts") > 2) & (outer > 0)), "cell"
    )
    part = F.when(in_largest, outer + bucket(inner, "node")).otherwise(
        bucket(outer, "node")
    )
    return _build_routes(
        unresolved, part, F.when(in_largest, outer).otherwise(outer + inner) - 1
    )


def _search_tile(shingling: Shingling, every_link: bool, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "part")
    )
    data, offsets = from_binary(tile["shingles"].combine_chunks())
    index = InvertedIndex(data.view(np.uint64), offsets // 8)
    is_self_join = tile["low"][0] == tile["high"][0]
    earlier_cells = tile["earlier_cells"].to_pylist()
    cell_masks = defaultdict(partial(np.zeros, len(tile), bool))
    for row, cells in enumerate(earlier_cells):
        for cell in cells:
            cell_masks[cell][row] = True

    link_counts = np.zeros(len(tile), np.int64)
    roots = tile["root"].to_numpy().copy()
    for row in range(len(tile) - 1):
        # Compare each pair only once: probe with the smaller set, in the first cell they share.
        eligible = (parts != parts[row]) | is_self_join
        eligible[: row + 1] = False
        for cell in earlier_cells[row]:
            eligible &= ~cell_masks[cell]
        if not every_link:
            eligible &= roots != roots[row]
        matches = index.search(
            row, shingling.required_overlap(sizes + sizes[row]), eligible
        )
        if len(matches):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merged_roots = np.unique(roots[np.append(matches, row)])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def search_tiles(
    sets: DataFrame, routes: DataFrame, shingling: Shingling, every_link: bool
) -> DataFrame:
    """Return the component ``root`` and ``links`` count of each linked ``node``, per tile.

    ``sets`` contains each node's ``shingles``, ``n_shingles`` and ``copies``. If ``every_link`` is
    false, already connected nodes are not compared, so ``links`` counts only the links found.
    """
    other_part = F.explode(F.sequence("first", "last")).alias("other")
    tiles = (
        routes.join(sets, "node")
        .select("*", other_part)
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("first", "last", "other")
    )
    return tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _search_tile(shingling, every_link, tile),
        "node bigint, root bigint, links bigint",
    )
