from pyspark.sql import functions as F

from wavespark.llm.groups import join_groups, part, parts_met


def made_up_rows(spark):
    """A group with a third of all rows, many small ones, and rows whose group is left out."""
    return spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key")).select("*", part("id"))


def test_every_row_meets_its_group_once(spark):
    rows = made_up_rows(spark)
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), parts_met()).where("key < 2500")
    plain = {(r.id, r.first) for r in rows.join(groups.drop("_parts"), "key", "left").select("id", "first").collect()}
    found = [tuple(r) for r in join_groups(rows, groups, ["key"], "left").select("id", "first").collect()]
    assert len(found) == 30_000 and set(found) == plain
    assert join_groups(rows, groups, ["key"]).count() == sum(first is not None for _, first in plain)


def test_a_large_group_is_dealt_out(spark):
    rows = made_up_rows(spark)
    listed = rows.groupBy("key").agg(parts_met()).select(F.size("_parts").alias("n"))
    assert listed.agg(F.sum("n")).first()[0] <= 30_000
    assert rows.groupBy("key", "_part").count().agg(F.max("count")).first()[0] < 20
