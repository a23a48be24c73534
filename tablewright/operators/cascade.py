"""Find the cascading effects of deleting a row or dropping a relation.

Both operators traverse chains of any length by path doubling: each iteration self-joins the paths,
so a chain of n edges takes about log2(n) iterations. Each one is checkpointed to the shared scratch
directory, which truncates lineage and lets work resume from the last iteration after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.sql import quote_identifier, quote_identifiers
from tablewright.operators.joins import flag_matches
from tablewright.operators.skew import skew_aware_join
from tablewright.scratch import ScratchDir


def find_cascading_orphans(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Find the rows to delete so that every ``parent`` references an existing ``key``.

    ``key`` must be unique. Returns the key, its ``depth`` below the missing parent (1 for a direct
    orphan), and that parent as ``missing``. Rows whose ancestor chain ends at a null parent or
    enters a cycle are not orphans.
    """
    edges = df.selectExpr(
        f"{quote_identifier(key)} AS node",
        f"{quote_identifier(parent)} AS ancestor",
        "1 AS depth",
    )
    paths = flag_matches(
        edges.where("ancestor IS NOT NULL"), df, "ancestor", [key], flag="open"
    )
    checkpointer = _IterationCheckpointer()
    depth_limit = 1
    while True:
        paths, max_orphan_depth = checkpointer.store(paths, "max(IF(open, 0, depth))")
        # Depths are contiguous, so if there is no orphan at the current limit, none is deeper.
        if max_orphan_depth != depth_limit:
            orphans = paths.where("NOT open")
            return orphans.selectExpr(
                f"node AS {quote_identifier(key)}", "depth", "ancestor AS missing"
            )
        # An ancestor with no path of its own is not an orphan, and neither are its descendants.
        unresolved = paths.where("open").selectExpr("node", "ancestor AS via")
        ancestor_paths = paths.selectExpr(
            "node AS via", "ancestor", f"depth + {depth_limit} AS depth", "open"
        )
        extended_paths = skew_aware_join(
            unresolved, ancestor_paths, ["via"], "inner"
        ).drop("via")
        paths = paths.where("NOT open").unionByName(extended_paths)
        depth_limit = depth_limit * 2


def find_shortest_paths(
    edges: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``depth`` from each ``source`` to every other reachable ``target`` node.

    The ``partition_by`` columns split the edges into independent graphs. Cycles are allowed.
    """
    partition_columns = quote_identifiers(partition_by)
    paths = edges.withColumn("depth", F.lit(1))
    checkpointer = _IterationCheckpointer()
    depth_limit = 1
    while True:
        pairs = paths.where("source != target").groupBy(
            *partition_columns, "source", "target"
        )
        paths, max_depth = checkpointer.store(
            pairs.agg(F.expr("min(depth) AS depth")), "max(depth)"
        )
        if max_depth != depth_limit:
            return paths
        # Any shortest path longer than the current limit starts with one of exactly that length.
        prefixes = paths.where(f"depth = {depth_limit}").selectExpr(
            *partition_columns, "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            *partition_columns,
            "source AS via",
            "target",
            f"depth + {depth_limit} AS depth",
        )
        extended_paths = skew_aware_join(
            suffixes, prefixes, [*partition_by, "via"], "inner"
        ).drop("via")
        paths = paths.unionByName(extended_paths)
        depth_limit = depth_limit * 2


class _IterationCheckpointer:
    """Checkpoints each iteration and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._latest: ScratchDir | None = None

    def store(self, df: DataFrame, metric_expr: str) -> tuple[DataFrame, object]:
        """Materialize ``df`` and return it with the value of the SQL aggregate ``metric_expr``."""
        scratch = ScratchDir(df.sparkSession)
        observation = Observation()
        materialized = scratch.materialize(
            df.observe(observation, F.expr(f"{metric_expr} AS value"))
        )
        if self._latest:
            self._latest.clear()
        self._latest = scratch
        return materialized, observation.get["value"]
