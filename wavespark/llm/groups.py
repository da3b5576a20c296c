"""Join rows to facts about their group, with large groups spread over many tasks.

Every row belongs to one of `PARTS` parts, by a hash of its own. A group lists
the parts that its rows are in, and is repeated once for each. So rows meet
their group by key and part: a group of millions is dealt out like millions of
small ones, while a group of one row is still a single row. No group is listed
more often than it has rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 12


def part(*names: str) -> Column:
    """The part of a row, from columns that differ within a group."""
    return F.pmod(F.xxhash64(*names), F.lit(PARTS)).cast("int").alias("_part")


def parts_met() -> Column:
    """Aggregate: the parts that a group's rows are in. Every group needs it for `join_groups`."""
    return F.collect_set("_part").alias("_parts")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """`rows` (with `_part`) joined to `groups` (with `_parts`, one row per key) on the keys; `_part` stays."""
    listed = groups.withColumn("_part", F.explode("_parts")).drop("_parts")
    return rows.join(listed, [*keys, "_part"], how)
