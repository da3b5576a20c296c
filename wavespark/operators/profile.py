"""Profiles of a table: missing values, frequencies, summaries, distinct counts.

Each profile is one aggregation over the table (all columns at once, combined
map-side), followed by an unpivot of the single result row or a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _unpivot_row(agg_row: DataFrame, keys: list[str], entries: list[tuple[str, list]]) -> DataFrame:
    """Turn wide aggregate columns into one row per entry: entries = [(name, [exprs...])]."""
    structs = [F.struct(F.lit(name).alias("column_name"), *exprs) for name, exprs in entries]
    return agg_row.select(*keys, F.explode(F.array(*structs)).alias("_e")).select(*keys, "_e.*")


def null_profile(df: DataFrame, columns: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass; NaN, '' and 'None' are not NULL."""
    cols = columns or [c for c in df.columns if c not in (by or [])]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    rows = F.count(F.lit(1)).alias("_rows")
    wide = df.groupBy(*(by or [])).agg(*aggs, rows)
    entries = [
        (c, [F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count")])
        for i, c in enumerate(cols)
    ]
    return _unpivot_row(wide, by or [], entries)


def nan_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NaN and NULL counts, separately, of every double column of one table."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    aggs = []
    for i, c in enumerate(doubles):
        aggs += [F.count_if(F.isnan(c)).alias(f"_nan{i}"), F.count_if(F.col(c).isNull()).alias(f"_null{i}")]
    wide = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    entries = [
        (c, [F.col(f"_nan{i}").alias("nan_count"), F.col(f"_null{i}").alias("null_count"), F.col("_rows").alias("rows")])
        for i, c in enumerate(doubles)
    ]
    return _unpivot_row(wide, [], entries).select(F.lit(table_name).alias("table_name"), "*")


def value_counts(df: DataFrame, columns: list[str], count_name: str = "count") -> DataFrame:
    """Rows per (column, value as text); NULL is its own value. One shuffle for all columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).groupBy("_p.column_name", "_p.value").agg(
        F.count(F.lit(1)).alias(count_name)
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, typed (not text as in describe())."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        (
            c,
            [
                F.col(f"_c{i}").alias("count"),
                F.col(f"_m{i}").alias("mean"),
                F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_hi{i}").alias("max"),
            ],
        )
        for i, c in enumerate(columns)
    ]
    return _unpivot_row(wide, [], entries)


def approx_distinct(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of the string columns (relative std. error `rsd`).

    The columns are unpivoted and sketched per column name, so there is one
    sketch buffer per group instead of one very wide buffer for all columns.
    """
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counted = df.select(F.explode(pairs).alias("_p")).groupBy("_p.column_name").agg(
        F.approx_count_distinct("_p.value", rsd).alias("approx_distinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select("column_name", F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"))
