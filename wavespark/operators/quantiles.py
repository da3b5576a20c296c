"""Per-group quantiles that stay distributed.

`rank_select` returns, for every group, the exact value at rank
ceil(fraction * n) among the group's n non-NULL values. It never holds a
whole group in one task: a mergeable sketch (`percentile_approx`) first
brackets the answer per group; one aggregation then counts the values below
the bracket and the distinct values inside it (combined map-side before the
shuffle); only the bracket, a sliver of about 6/accuracy of each group, is
ordered to find the exact rank. A hot group therefore costs no more memory
than a small one.

`approx_quantiles` is the plain sketch, for reports that accept a rank error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Places in which the values of one group meet its bracket, so that a hot group isn't joined by one task.
SALTS = 64


def rank_select(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    fraction: float = 0.5,
    accuracy: int = 10_000,
    value_name: str = "value",
    count_name: str = "n",
    mean_name: str | None = None,
) -> DataFrame:
    """Exact value at rank ceil(fraction * n) (1-based, ascending) per group, with n and, if named, the mean."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    keys = list(group_cols)
    v = F.col(value_col).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    margin = 3.0 / accuracy
    bracket = [max(fraction - margin, 0.0), min(fraction + margin, 1.0)]
    rank = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(str(fraction)))).cast("long")
    stats = (
        base.groupBy(*keys)
        .agg(F.count("*").alias("_n"), F.avg("_v").alias("_mean"), F.percentile_approx("_v", bracket, accuracy).alias("_br"))
        .where(F.col("_n") > 0)
        .select(
            *[F.col(k).alias(f"_r_{k}") for k in keys],
            F.struct("_n", "_mean", F.greatest(F.lit(1).cast("long"), rank).alias("_k"), F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi")).alias("_s"),
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_r_salt"),
        )
    )
    # Equal values are counted before they meet the brackets, and a group's values meet them in SALTS places.
    values = base.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    salted = values.withColumn("_salt", F.pmod(F.hash("_v"), F.lit(SALTS)))
    same_group = F.col("_salt") == F.col("_r_salt")
    for k in keys:
        same_group &= F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    near = salted.join(stats, same_group).where(F.col("_v") <= F.col("_s._hi"))
    # Values below the bracket collapse into one counted row (_vv is NULL, which sorts first).
    inside = F.when(F.col("_v") >= F.col("_s._lo"), F.col("_v"))
    counted = near.groupBy(*keys, inside.alias("_vv")).agg(F.sum("_c").alias("_c"), F.first("_s").alias("_s"))
    w = Window.partitionBy(*keys).orderBy("_vv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counted.withColumn("_cum", F.sum("_c").over(w)).where(F.col("_vv").isNotNull() & (F.col("_cum") >= F.col("_s._k")))
    picked = reached.groupBy(*keys).agg(F.first("_s").alias("_s"), F.min("_vv").alias(value_name)).where(F.col("_s").isNotNull())
    means = [F.col("_s._mean").alias(mean_name)] if mean_name else []
    return picked.select(*keys, F.col("_s._n").alias(count_name), value_name, *means)


def approx_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, fractions: list[float], names: list[str],
    accuracy: int = 10_000, count_name: str = "n",
) -> DataFrame:
    """Sketch-based quantiles per group; rank error at most n / accuracy."""
    v = F.col(value_col).cast("double")
    q = F.percentile_approx(F.when(~F.isnan(v), v), list(fractions), accuracy).alias("_q")
    out = df.groupBy(*group_cols).agg(F.count(v).alias(count_name), q)
    return out.select(*group_cols, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
