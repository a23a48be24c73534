"""Incrementally refresh a summary table when its detail rows change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import join_identifiers, quote_identifiers


@dataclass(frozen=True)
class Summary:
    """An aggregation that produces one row per group of detail rows.

    Attributes:
        group_by: The grouping columns.
        aggregates: Aggregate expressions, including non-invertible ones such as ``max``.
        where: A SQL predicate on the grouping columns that selects the groups to keep.
    """

    group_by: Sequence[str]
    aggregates: Sequence[Column]
    where: str = "true"

    def of(self, detail: DataFrame) -> DataFrame:
        """Compute the full summary of ``detail``."""
        return (
            detail.where(self.where)
            .groupBy(*quote_identifiers(self.group_by))
            .agg(*self.aggregates)
        )

    def groups_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct grouping keys of the given detail rows, for use in ``refresh``."""
        return df.where(self.where).select(self._group.alias("_group")).distinct()

    def refresh(
        self, summary: DataFrame, detail: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Recompute the materialized ``groups`` in ``summary``, dropping any that are now empty.

        If ``groups`` can be broadcast, Spark uses it to filter the detail rows. Otherwise the join
        reuses the aggregation's shuffle, and partial aggregation first reduces even a skewed group
        to one row per task.
        """
        grouped = (
            detail.where(self.where).withColumn("_group", self._group).groupBy("_group")
        )
        recomputed = grouped.agg(*self.aggregates).join(groups, "_group", "left_semi")
        unchanged = summary.join(groups, self._group == F.col("_group"), "left_anti")
        return unchanged.unionByName(recomputed.select("_group.*", "*").drop("_group"))

    @property
    def _group(self) -> Column:
        """The grouping columns as a struct, for null-safe comparison."""
        return F.expr(f"struct({join_identifiers(self.group_by)})")
