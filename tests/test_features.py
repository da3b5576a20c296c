"""Feature stages: leak check, one-hot encoding, scaling and fill values."""

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from wavespark.operators import features as FE


def test_label_that_is_a_feature_is_rejected():
    with pytest.raises(ValueError):
        FE.FeatureSpec(label="gender", numeric=("gender", "age")).check()


def test_one_hot_vectors_match_mllib(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "level string")
    idx = StringIndexer(inputCol="level", outputCol="i").fit(df)
    ohe = OneHotEncoder(inputCols=["i"], outputCols=["v"], dropLast=True).fit(idx.transform(df))
    mllib = {r.level: r.vec for r in ohe.transform(idx.transform(df)).select("level", vector_to_array("v").alias("vec")).collect()}
    index = FE.category_index({"level": idx.labels}, df, ["level"])
    ours = {r.value: r.vec for r in FE.one_hot_vectors(index).collect()}
    assert ours == mllib == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_single_category_gives_empty_vector(spark):
    index = spark.createDataFrame([("level", "x", 0, 3)], "column_name string, value string, idx int, count bigint")
    assert FE.one_hot_vectors(index).first().vec == []


def test_fill_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    med = FE.fill_values(df, ["x"], "median").first()
    mean = FE.fill_values(df, ["x"], "mean").first()
    assert med.fill_value == 2.0 and mean.fill_value == 2.5
    empty = FE.fill_values(df.where("x IS NULL"), ["x"], "median").first()
    assert empty.fill_value is None


def test_pipeline_fits_on_training_rows_and_scales(spark):
    rows = [
        ("Senior" if i % 3 else "Junior", "A" if i % 2 else "B", "Bank" if i % 5 else "Startup", float(i % 2), 30.0 + i,
         None if i == 3 else float(i), 50000.0 + i, 25, None)
        for i in range(40)
    ]
    df = spark.createDataFrame(
        rows,
        "level string, company_size string, company_type string, gender double, age double, experience double, "
        "total_comp double, vacation_days int, total_comp_prev double",
    )
    stages = FE.fit_feature_stages(df, FE.PAY_FEATURES)
    out = stages.transform(df).select(vector_to_array("features").alias("f"), vector_to_array("scaled_features").alias("s")).collect()
    # Two categories per column: one indicator each, then gender, age, experience.
    assert all(len(r.f) == 6 for r in out)
    train_experience = sorted(float(i) for i in range(40) if i != 3)
    median = train_experience[(len(train_experience) + 1) // 2 - 1]
    assert out[3].f[5] == median
    assert all(len(r.s) == 6 for r in out)


def test_features_are_divided_by_their_deviation_without_centring(spark):
    """Experience varies, gender is the same for all: its deviation is 0, and so are its scaled values."""
    rows = [(level, "10-50", "Product", 1.0, 30, years, 20, 10.0) for level, years in (("Senior", 2), ("Senior", 4), ("Junior", 9))]
    df = spark.createDataFrame(rows, "level string, company_size string, company_type string, gender double, age int, experience int, vacation_days int, total_comp_prev double")
    scaled = FE.fit_feature_stages(df, FE.PAY_FEATURES).transform(df).orderBy("experience").select(vector_to_array("scaled_features")).collect()
    # Being Senior is 1, 1, 0 with deviation sqrt(1/3); experience is 2, 4, 9 with deviation sqrt(13). Age doesn't vary either.
    expected = [(3**0.5, 0.0, 0.0, 2 / 13**0.5), (3**0.5, 0.0, 0.0, 4 / 13**0.5), (0.0, 0.0, 0.0, 9 / 13**0.5)]
    assert [tuple(r[0]) for r in scaled] == [pytest.approx(e) for e in expected]


def test_a_category_with_one_training_value_adds_no_entries(spark):
    rows = [("Senior", "10-50", "Product", 1.0, 30, 5, 20, 10.0), ("Junior", "10-50", "Product", 0.0, 40, 9, 30, 20.0)]
    df = spark.createDataFrame(rows, "level string, company_size string, company_type string, gender double, age int, experience int, vacation_days int, total_comp_prev double")
    stages = FE.fit_feature_stages(df, FE.PAY_FEATURES)
    assert {len(r.features) for r in stages.transform(df).collect()} == {1 + 3}
