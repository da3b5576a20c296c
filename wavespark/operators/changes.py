"""What changed between two states of a table, and the way from the one to the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavespark.operators.sieve import sieve


def in_one_only(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Values of the columns that only one of the tables has. Neither has any twice."""
    both = before.select(*columns).unionByName(after.select(*columns))
    return both.groupBy(*columns).agg(F.count("*").alias("_n")).where(F.col("_n") == 1).select(*columns)


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose row was added, removed or changed: the keys, change, changed, and the values after.

    `changed` names the columns that differ, in ascending order; NULL equals NULL. Keys are unique and not NULL.
    """
    values = [c for c in after.columns if c not in keys]
    old, new = (df.select(*keys, F.struct(*values).alias(name)) for df, name in ((before, "old"), (after, "new")))
    both = old.join(new, keys, "full")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in sorted(values)]))
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = F.when(kept, differs).otherwise(F.array().cast("array<string>"))
    rows = both.select(*keys, change.alias("change"), changed.alias("changed"), *[F.col(f"new.`{c}`").alias(c) for c in values])
    return rows.where((F.col("change") != "changed") | (F.size("changed") > 0))


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The table after the changes. Applying them again alters nothing. Rows without changes aren't moved."""
    touched, others = sieve(table, changes, keys)
    kept = others.unionByName(touched.join(changes, keys, "left_anti").select(*table.columns))
    return kept.unionByName(changes.where(F.col("change") != "removed").select(*table.columns))
