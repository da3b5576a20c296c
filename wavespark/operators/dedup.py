"""Collapse exported repeats and edits to the newest version of each response.

Uses one grouped aggregation with `max_by`, which Spark combines map-side
before the shuffle, so a response with very many versions never has to fit
in one task's memory (unlike a row_number window, which sorts a whole group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key: str | list[str] = "response_id",
    version: str | Column = "received_at",
    count_versions: str | None = "versions",
) -> DataFrame:
    """One row per key: the row with the greatest `version` (ties must be identical rows)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(version) if isinstance(version, str) else version
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), order).alias("_latest")]
    if count_versions:
        aggs.append(F.count_distinct(order).alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in others]
    if count_versions:
        cols.append(F.col(count_versions))
    return out.select(*cols)
