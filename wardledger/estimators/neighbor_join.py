"""Exact nearest-neighbour join between two arms, implemented with a sort and a few equi-joins.

1. Sort all points along a Z-order curve, which largely preserves locality. The adjacent points
   from the opposite arm give each point an initial upper bound on its neighbour distance.
2. Build a tree by recursively splitting the curve into equal-sized nodes, down to single points.
   Each node stores a bounding box per arm.
3. Join every point against the tree, level by level. Prune nodes whose bounding box lies beyond
   the bound, and use the first point of each remaining node to tighten the bound.

Pruning never drops a true neighbour or tie, and each point visits only a few nodes per level. Nodes
are split by rank, so dense clusters do not skew their size. The cost is about O(n log n) for a few
covariates; as with any exact search, performance degrades in high dimensions.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.sql import double_literal, named_columns
from wardledger.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from wardledger.operators.ordering import with_global_index

MAX_FAN_OUT = 100

_CURVE_BITS = 62
# Number of points per window partition when computing the initial bound.
_CURVE_SEGMENT_SIZE = 1024
# The padding far exceeds coordinate rounding error and the tie tolerance, so neither drops a match.
_PADDED_BOUND_SQL = "bound.distance * (1 + 1e-6D) + 1e-9D"


@dataclass(frozen=True)
class SearchTolerance:
    """Approximate search tolerance: accept up to (1 + relative) * minimum distance + absolute."""

    relative: float = 0.0
    absolute: float = 0.0


EXACT_SEARCH = SearchTolerance()


def find_neighbor_candidates(
    points_df: DataFrame,
    coord_cols: Sequence[str],
    block_cols: Sequence[str] = (),
    *,
    neighbors: int = 1,
    slack: SearchTolerance = EXACT_SEARCH,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Pair each point with its nearest neighbours in the opposite arm of its block, including ties.

    `points_df` needs an `arm` of 0 or 1, Euclidean coordinates in `coord_cols`, the `block_cols`
    and a `point` column of any type. The result has the point ID `query`, the query's `point`, and
    the `match`. It may also contain near-ties, so the caller must apply its own tie rule.
    """
    if neighbors < 1 or (neighbors > 1 and slack != EXACT_SEARCH):
        raise ValueError(
            "Ask for at least one neighbour, and for exactly one if approximate"
        )
    indexed_df, num_points = with_global_index(
        _with_z_order(points_df, coord_cols),
        [*block_cols, "curve", *coord_cols],
        "position",
    )
    fan_out, depth = _choose_tree_shape(num_points, max_fan_out)
    group_cols = [*block_cols, "arm"]
    num_groups = (
        indexed_df.select(*group_cols).distinct().count()
        if block_cols and num_points > MAX_BROADCAST_ROWS
        else 2
    )

    frontier_df = indexed_df.selectExpr(
        *block_cols,
        "1 - arm AS arm",
        "position AS query",
        "point",
        *coord_cols,
        f"{_initial_bound_sql(coord_cols, block_cols, neighbors)} AS bound",
        "0L AS run",
    )
    for node_size in (fan_out**level for level in reversed(range(depth))):
        nodes_df = _build_tree_level(
            indexed_df, group_cols, coord_cols, node_size, fan_out
        )
        if (
            min(num_points, 2 * (num_points // node_size + num_groups))
            <= MAX_BROADCAST_ROWS
        ):
            nodes_df = F.broadcast(nodes_df)
        visited_df = lookup_join(frontier_df, nodes_df, [*group_cols, "run"], "inner")
        frontier_df = _prune_tree_nodes(
            visited_df, frontier_df.columns, coord_cols, node_size, neighbors, slack
        )
    return frontier_df.select("query", "point", "match")


def _choose_tree_shape(num_points: int, max_fan_out: int) -> tuple[int, int]:
    """Return the smallest fan-out that fits `num_points` at the minimum depth, and that depth."""
    if max_fan_out < 2:
        raise ValueError("A run must be allowed at least two parts")
    depth = 1
    while max_fan_out**depth < num_points:
        depth += 1
    return (
        next(
            fan_out
            for fan_out in range(2, max_fan_out + 1)
            if fan_out**depth >= num_points
        ),
        depth,
    )


def _with_z_order(points_df: DataFrame, coord_cols: Sequence[str]) -> DataFrame:
    """Add the Z-order key `curve` by mapping coordinates to (0, 1) and interleaving their bits."""
    cells = {f"cell_{axis}": axis for axis in coord_cols[:_CURVE_BITS]}
    bits = min(_CURVE_BITS // len(cells), 32)
    scale = double_literal((2**bits - 1) / math.pi)
    input_cols = points_df.columns
    points_df = points_df.selectExpr(
        "*",
        *[
            f"bigint((atan({x}) + pi() / 2) * {scale}) AS {cell}"
            for cell, x in cells.items()
        ],
    )
    # Spread each cell's bits for interleaving, in groups of 16, 8, 4, 2 and 1.
    for width in (16, 8, 4, 2, 1):
        if width < bits:
            mask = sum(
                1 << ((bit - bit % width) * len(cells) + bit % width)
                for bit in range(bits)
            )
            shift = width * (len(cells) - 1)
            spread_exprs = {
                cell: f"({cell} | shiftleft({cell}, {shift})) & {mask}L"
                for cell in cells
            }
            points_df = points_df.select(*input_cols, *named_columns(**spread_exprs))
    interleaved = " | ".join(
        f"shiftleft({cell}, {index})" for index, cell in enumerate(cells)
    )
    return points_df.selectExpr(*input_cols, f"{interleaved} AS curve")


def _euclidean_norm_sql(differences: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({diff}) * ({diff})' for diff in differences)})"


def _bound_sql(distance: str, position: str) -> str:
    """Return SQL for a bound struct: the distance to an actual point and its curve position."""
    return f"struct(coalesce({distance}, double('inf')) AS distance, {position} AS position)"


def _initial_bound_sql(
    coord_cols: Sequence[str], block_cols: Sequence[str], neighbors: int
) -> str:
    """Return SQL for the initial bound, from the adjacent opposite-arm points on the curve."""
    partition_by = ", ".join([*block_cols, f"position DIV {_CURVE_SEGMENT_SIZE}"])
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {partition_by} ORDER BY position)"
    point_struct = f"struct(position, {', '.join(coord_cols)})"
    bounds = []
    for window_func in ("lag", "lead"):
        for offset in range(1, neighbors + 1):
            control, treated = (
                f"{window_func}(if(arm = {arm}, {point_struct}, NULL), {offset}) {window_clause}"
                for arm in (0, 1)
            )
            candidate = f"if(arm = 1, {control}, {treated})"
            distance = _euclidean_norm_sql(
                f"{candidate}.{axis} - {axis}" for axis in coord_cols
            )
            bounds.append(_bound_sql(distance, f"{candidate}.position"))
    return f"sort_array(array({', '.join(bounds)}))[{neighbors - 1}]"


def _build_tree_level(
    indexed_df: DataFrame,
    group_cols: Sequence[str],
    coord_cols: Sequence[str],
    node_size: int,
    fan_out: int,
) -> DataFrame:
    """Return each arm's nodes of `node_size` positions, with node ID `part` and parent ID `run`."""
    if node_size == 1:
        leaf_exprs = [f"{axis} AS first_{axis}" for axis in ("position", *coord_cols)]
        nodes_df = indexed_df.selectExpr(
            *group_cols, "position AS part", *leaf_exprs, "point AS match"
        )
    else:
        agg_exprs = {"first_position": "min(position)"}
        for axis in coord_cols:
            agg_exprs[f"first_{axis}"] = f"min_by({axis}, position)"
            agg_exprs[f"low_{axis}"] = f"min({axis})"
            agg_exprs[f"high_{axis}"] = f"max({axis})"
        nodes_df = indexed_df.groupBy(
            *group_cols, *named_columns(part=f"position DIV {node_size}L")
        ).agg(*named_columns(**agg_exprs))
    return nodes_df.selectExpr("*", f"part DIV {fan_out} AS run")


def _prune_tree_nodes(
    visited_df: DataFrame,
    frontier_cols: Sequence[str],
    coord_cols: Sequence[str],
    node_size: int,
    neighbors: int,
    slack: SearchTolerance,
) -> DataFrame:
    """Return the visited nodes that may contain a neighbour, as the next level's frontier."""
    first_point_distance = _euclidean_norm_sql(
        f"first_{axis} - {axis}" for axis in coord_cols
    )
    box_distance = _euclidean_norm_sql(
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
        for axis in coord_cols
    )
    passthrough_cols = [column for column in frontier_cols if column != "run"]
    if node_size == 1:
        box_distance = first_point_distance
        passthrough_cols = [*passthrough_cols, "match"]

    # `slack` inflates the box distance, so always keep the node whose point set the current bound.
    inflated_distance = (
        f"gap * {double_literal(1 + slack.relative)} + {double_literal(slack.absolute)}"
    )
    within_bound = f"{inflated_distance} <= {_PADDED_BOUND_SQL} OR run = bound.position DIV {node_size}L"
    distance_window = (
        Window.partitionBy("query")
        .orderBy("offer")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidate_bound = _bound_sql(first_point_distance, "first_position")
    return (
        visited_df.selectExpr(
            *passthrough_cols,
            "part AS run",
            f"{box_distance} AS gap",
            f"{candidate_bound} AS offer",
        )
        .filter(within_bound)
        .withColumn(
            "bound",
            F.least("bound", F.nth_value("offer", neighbors).over(distance_window)),
        )
        .filter(within_bound)
        .drop("gap", "offer")
    )
