from pyspark.sql import functions as F

from wavespark.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT


def test_a_final_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("5",), ("5\n",)], "x string")
    assert [tuple(r) for r in df.select(F.col("x").rlike(DECIMAL_TEXT), F.col("x").rlike(INTEGER_TEXT)).collect()] == [(True, True), (False, False)]
