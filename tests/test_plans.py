"""Plan shape: harmonising and cleaning stay narrow, filters reach the scan, no Python in the hot path."""

from wavespark.plans import inputs as I
from wavespark.plans import survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_harmonize_and_clean_have_no_shuffle_and_no_python(spark, data_root):
    from wavespark.operators.clean import clean_responses
    from wavespark.operators.harmonize import harmonize_waves

    root = f"{data_root}/sf0.001"
    h = harmonize_waves(I.waves(spark, root))
    for df in (h, clean_responses(h, I.rules(spark, root, "company_size"))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_medians_join_on_spread_keys_without_broadcasts(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (survey.median_total_pay, survey.experience_pay_curve):
            plan = _plan(job(spark, f"{data_root}/sf0.001"))
            assert "NestedLoop" not in plan and "Cartesian" not in plan
            assert "_salt" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filters_on_answers_reach_the_scan_and_prune_waves(spark, data_root):
    from pyspark.sql import functions as F

    h = I.harmonized(spark, f"{data_root}/sf0.001")
    plan = _plan(h.where((F.col("level") == "Senior") & (F.col("wave") == 2020)))
    assert "PushedFilters: [IsNotNull(level), EqualTo(level,Senior)]" in plan
    assert plan.count("FileScan parquet") == 1


def test_outlier_filter_sits_directly_on_each_scan(spark, data_root):
    lines = _plan(survey.drop_outliers(spark, f"{data_root}/sf0.001")).split("\n")
    steps = [line for line in lines if "ColumnarToRow" not in line]
    filters = [i for i, line in enumerate(steps) if " Filter " in line]
    assert len(filters) == 3
    assert all("FileScan parquet" in steps[i + 1] for i in filters)


def test_columns_are_pruned_at_the_scan(spark, data_root):
    plan = _plan(survey.encode_gender(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<gender:string>" in plan
