"""Running totals and exact quantiles of groups of any size.

Rows are dealt out by ranges of (group, value), so a large group is spread over
many tasks. Each task adds up its own part; the parts' totals, one row per
group and part, then tell how much lies before each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavespark.sources.workspace import run_dir


def many_tasks(df: DataFrame, *by: str) -> DataFrame:
    """Rows dealt out over all shuffle partitions, which Spark then doesn't merge into fewer."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def running_totals(counted: DataFrame, group: str, value: str, counts: list[str]) -> DataFrame:
    """Add to every row of a group, in ascending order of `value`, what its counts add up to.

    `counted` has one row per group and value; several group columns go into one struct, in which NULL equals
    NULL. Adds `next`, the group's next larger value, and for each count c `upto_c`, the sum over values up to
    this one, and `total_c`, the sum over the group.
    """
    spark = counted.sparkSession
    folder = run_dir(spark, "running_totals")
    # Written down, because ranges are drawn from a sample and may differ when computed anew.
    dealt = counted.select(F.col(group).alias("_group"), F.col(value).alias("_value"), *counts)
    dealt.repartitionByRange("_group", "_value").withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    of_group = Window.partitionBy("_group")
    by_part = of_group.orderBy("_part")
    parts = rows.groupBy("_group", "_part").agg(F.min("_value").alias("_lowest"), *[F.sum(c).alias(c) for c in counts]).select(
        "_group",
        "_part",
        F.lead("_lowest").over(by_part).alias("_after"),
        *[(F.sum(c).over(by_part) - F.col(c)).alias(f"_before_{c}") for c in counts],
        *[F.sum(c).over(of_group).alias(f"total_{c}") for c in counts],
    )
    within = Window.partitionBy("_group", "_part").orderBy("_value")
    # Sorted groups shrink so well on their way that Spark would merge far more of them into a task than fit in memory.
    return many_tasks(rows, "_group", "_part").join(parts, ["_group", "_part"]).select(
        F.col("_group").alias(group),
        F.col("_value").alias(value),
        F.coalesce(F.lead("_value").over(within), "_after").alias("next"),
        *counts,
        *[(F.sum(c).over(within) + F.col(f"_before_{c}")).alias(f"upto_{c}") for c in counts],
        *[f"total_{c}" for c in counts],
    )


def at_rank(totals: DataFrame, group: str, value: str, count: str, quarters: dict[str, int]) -> DataFrame:
    """Per group of `running_totals`: n, and the values at rank ceil(n q / 4), named by the keys of `quarters`."""
    rank = {name: F.floor((F.col(f"total_{count}") * q + 3) / 4) for name, q in quarters.items()}
    picked = [F.min(F.when(F.col(f"upto_{count}") >= r, F.col(value))).alias(name) for name, r in rank.items()]
    return totals.groupBy(group).agg(F.first(f"total_{count}").alias("n"), *picked)


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, and the median, the value at rank ceil(n / 2) of the values that aren't NULL."""
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("c"))
    return at_rank(running_totals(counted, group, value, ["c"]), group, value, "c", {"median": 2})
