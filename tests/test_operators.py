"""Cleaning, deduplication, quantiles, profiles and metrics against brute force on small made-up rows."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wavespark.operators import clean as C
from wavespark.operators import profile as P
from wavespark.operators.dedup import latest_versions
from wavespark.operators.features import with_split
from wavespark.operators.quantiles import rank_select


def test_drop_outliers_keeps_the_limit_and_drops_missing(spark):
    df = spark.createDataFrame([(1, 500000.0), (2, 500001.0), (3, None), (4, float("nan"))], "id int, salary double")
    kept = C.drop_outliers(df, columns=("salary",))
    assert [r.id for r in kept.collect()] == [1]


def test_latest_versions_collapses_repeats_and_counts_versions(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 20, "b"), (2, 5, "c")] + [(3, t, f"v{t}") for t in range(200)]
    df = spark.createDataFrame(rows, "response_id long, received_at long, answer string")
    got = {r.response_id: (r.received_at, r.answer, r.versions) for r in latest_versions(df).collect()}
    assert got == {1: (20, "b", 2), 2: (5, "c", 1), 3: (199, "v199", 200)}


def _brute_rank(values, fraction):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(len(vals) * fraction - 1e-12))
    return vals[k - 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=300),
    st.sampled_from([0.25, 0.5, 0.75, 1.0, 0.1]),
)
def test_rank_select_matches_brute_force(spark, data, fraction):
    df = spark.createDataFrame(data, "g string, v int")
    # A coarse sketch forces the bracket logic to do the exact work.
    got = {r.g: (r.n, r.value) for r in rank_select(df, ["g"], "v", fraction, accuracy=20).collect()}
    want = {}
    for g in {g for g, _ in data}:
        vals = [v for gg, v in data if gg == g and v is not None]
        if vals:
            want[g] = (len(vals), float(_brute_rank(vals, fraction)))
    assert got == want


def test_rank_select_global_and_hot_group(spark):
    rnd = random.Random(7)
    data = [("hot", rnd.randint(0, 10_000)) for _ in range(20_000)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: r.value for r in rank_select(df, ["g"], "v", 0.5, accuracy=50).collect()}
    assert got == {"hot": float(_brute_rank([v for g, v in data if g == "hot"], 0.5)), "cold": 2.0}
    overall = rank_select(df, [], "v", 0.5).first()
    assert overall.value == float(_brute_rank([v for _, v in data], 0.5)) and overall.n == len(data)


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "response_id")
    a = {tuple(r) for r in with_split(df.repartition(1)).collect()}
    b = {tuple(r) for r in with_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(1 for r in a if r[2] == "train") / len(a)
    assert 0.77 < share < 0.83


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([(None, "", 1.0), ("None", None, float("nan")), ("x", "y", None)], "a string, b string, c double")
    got = {r.column_name: (r.position, r.null_count, r.row_count) for r in P.null_profile(df).collect()}
    assert got == {"a": (1, 1, 3), "b": (2, 1, 3), "c": (3, 1, 3)}


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (6,)], "x int")
    r = P.describe_numeric(df, ["x"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (3, 3.0, 1.0, 6.0)
    assert abs(r["stddev"] - 2.6457513110645907) < 1e-12


def test_validate_rows_reasons(spark):
    df = spark.createDataFrame(
        [
            (1, 2018, "14/12/2018 10:00:00", "Male", 50000.0, 50000.0, "5"),
            (2, 2018, "bad", "Male", 50000.0, 50000.0, "5"),
            (3, 2018, "bad", "Diverse", None, None, "60"),
        ],
        "response_id long, wave int, submitted_raw string, gender string, salary double, total_comp double, experience_raw string",
    ).withColumn("received_at", F.current_timestamp())
    got = {r.response_id: (r.reasons, r.rejected) for r in C.validate_rows(df).collect()}
    assert got == {2: (["bad_date"], False), 3: (["bad_date", "bad_experience", "bad_gender", "no_salary", "total_cap"], True)}
