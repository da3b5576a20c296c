"""CSV round trip, declared-schema reads and the versioned table's commit rules."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.sources.csv_io import read_csv, write_csv
from wavespark.sources.tables import WAVE_SCHEMAS, read_declared, read_waves
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.wave_csv import WAVE_HEADERS, read_wave_csv


def test_csv_round_trip_is_lossless(spark, scratch):
    # Made-up answers with commas, quotes, umlauts, outer blanks and a line break.
    rows = [
        (1, "Köln", 'a "q", b', " Python ", datetime.date(2020, 1, 2), datetime.datetime(2020, 1, 2, 3, 4, 5, 678901), True, 1.5),
        (2, "", "line\nbreak", None, None, None, None, None),
    ]
    schema = "id long, city string, position string, tech string, d date, ts timestamp, flag boolean, x double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/csv"
    write_csv(df, path)
    back = {r.id: r for r in read_csv(spark, path, df.schema).collect()}
    assert tuple(back[1]) == rows[0]
    assert back[2].city is None and back[2].position == "line\nbreak" and back[2].tech is None
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"a ""q"", b"' in text


def test_declared_read_fails_on_missing_column(spark, scratch):
    spark.range(3).withColumnRenamed("id", "response_id").write.parquet(f"{scratch}/t")
    with pytest.raises(KeyError):
        read_declared(spark, f"{scratch}/t", WAVE_SCHEMAS[2018])


def test_versioned_table_commit_replace_and_tags(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/vt")
    schema = spark.range(1).schema
    assert t.read(schema).count() == 0
    t.commit({"a": spark.range(0, 3), "b": spark.range(10, 12)})
    assert sorted(r.id for r in t.read(schema).collect()) == [0, 1, 2, 10, 11]
    # An uncommitted write is never read.
    spark.range(100, 200).write.parquet(f"{scratch}/vt/data/orphan/a")
    t.commit({"a": spark.range(5, 6)}, tag="batch-1")
    assert sorted(r.id for r in t.read(schema).collect()) == [5, 10, 11]
    assert t.has_tag("batch-1") and not t.has_tag("batch-2")


def test_wave_csv_finds_columns_by_header(spark, data_root, scratch):
    for year, wave in read_waves(spark, f"{data_root}/odd").items():
        named = wave.withColumnsRenamed(WAVE_HEADERS[year])
        shuffled = named.select(F.lit("x").alias("Another question"), *[F.col(f"`{c}`") for c in reversed(named.columns)])
        write_csv(shuffled, f"{scratch}/{year}")
        texts = [f.name for f in wave.schema.fields if f.dataType.typeName() == "string"]
        want = wave.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
        got = read_wave_csv(spark, f"{scratch}/{year}", year)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        write_csv(shuffled.drop("City"), f"{scratch}/{year}-incomplete")
        with pytest.raises(KeyError, match="City"):
            read_wave_csv(spark, f"{scratch}/{year}-incomplete", year)


def test_received_at_is_the_same_instant_in_any_session_zone(spark, scratch):
    # Half past midnight and half past one UTC fall into the hour that Berlin repeats in autumn.
    spark.sql("SELECT TIMESTAMP_NTZ '2020-10-25 00:30:00' AS received_at UNION ALL SELECT TIMESTAMP_NTZ '2020-10-25 01:30:00'").write.parquet(f"{scratch}/t")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        t = read_declared(spark, f"{scratch}/t", T.StructType([WAVE_SCHEMAS[2018]["received_at"]]))
        assert sorted(r[0] for r in t.select(F.unix_seconds("received_at")).collect()) == [1603585800, 1603589400]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
