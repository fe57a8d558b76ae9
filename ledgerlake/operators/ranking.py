"""Exact positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def with_positions(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 1) in their group by the ascending columns ``order``, and the group's ``members``.

    A window over each group would put it into one task.  Here the rows are sorted across tasks; each task counts
    within its own part of a group, and the sizes of the parts before it are added.  Group columns must not be NULL,
    and ``order`` must tell the rows of a group apart.
    """
    work_dir(rows.sparkSession)
    columns = rows.columns
    # Sampling decides where the parts end, so they are fixed before they are read twice.
    dealt = rows.repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"),
                         F.sum("__size").over(Window.partitionBy(*group)).alias("members"))
    place = F.row_number().over(Window.partitionBy(*group, "__part").orderBy(*order))
    placed = dealt.withColumn("__place", place).join(parts, [*group, "__part"])
    return placed.select(*columns, (F.col("__before") + F.col("__place")).alias("position"), "members")


def equal_part(position: F.Column, members: F.Column, parts: int) -> F.Column:
    """Which of ``parts`` equal parts a position falls into, from 1; sizes differ by at most one, larger parts first."""
    size, larger = F.floor(members / parts), members % parts
    in_larger = position <= larger * (size + 1)
    return (F.when(in_larger, F.floor((position - 1) / (size + 1)))
            .otherwise(larger + F.floor(F.try_divide(position - 1 - larger * (size + 1), size))) + 1).cast("int")
