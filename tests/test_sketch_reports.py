"""Reports without a SQL statement: sketch accuracy, quartile ranks and schema drift."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.plans import inputs as I
from wavespark.plans import survey


def test_approx_distinct_is_within_five_percent(spark, data_root):
    root = f"{data_root}/odd"
    h = I.harmonized(spark, root)
    exact = {c: h.select(c).where(F.col(c).isNotNull()).distinct().count()
             for c in [f.name for f in h.schema.fields if isinstance(f.dataType, T.StringType)]}
    got = {r.column_name: r.approx_distinct for r in survey.approx_distinct_values(spark, root).collect()}
    assert set(got) == set(exact)
    for c, m in exact.items():
        assert (got[c] == 0) == (m == 0)
        assert abs(got[c] - m) <= 0.05 * m


def test_quartiles_have_ranks_within_one_percent(spark, data_root):
    root = f"{data_root}/sf0.001"
    m = I.model_table(spark, root).select("wave", "level", "total_comp").collect()
    for r in survey.pay_quantiles_by_level(spark, root).collect():
        values = sorted(x.total_comp for x in m if x.wave == r.wave and x.level == r.level)
        assert r.n == len(values) and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_schema_drift_lists_every_raw_column(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = {r.column_name: r for r in survey.wave_schema_drift(spark, root).collect()}
    assert rows["response_id"].waves == 3 and rows["received_at"].type_2019 == "timestamp"
    assert rows["bonus"].type_2019 == "double" and rows["bonus"].type_2018 is None and rows["bonus"].waves == 1
    assert rows["extras_raw"].type_2020 == "string" and rows["tech"].waves == 2
