"""Streams end where the batch jobs end, however the files are divided, and survive restarts."""

from pyspark.sql import functions as F

from wavespark.operators.clean import clean_responses
from wavespark.operators.dedup import latest_versions
from wavespark.operators.harmonize import harmonize_waves
from wavespark.plans import inputs as I
from wavespark.plans.uploads import merge_uploads_into_wave
from wavespark.sources.tables import read_table
from wavespark.streaming.responses import clean_response_stream, daily_response_stream
from wavespark.streaming.uploads import ingest_upload_stream


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_clean_stream_matches_batch_for_any_division_and_restart(spark, data_root, scratch):
    root = f"{data_root}/odd"
    wave = read_table(spark, root, "survey_2020")
    rules = I.rules(spark, root, "company_size")
    want = clean_responses(latest_versions(harmonize_waves({2020: wave}), count_versions=None), rules)
    # Stage the first half of the arrival weeks, run, then the rest, and resume from the same checkpoint.
    staged = wave.withColumn("arrival_week", F.to_date(F.date_trunc("week", "received_at")))
    weeks = sorted(r[0] for r in staged.select("arrival_week").distinct().collect())
    half = weeks[len(weeks) // 2]
    staged.where(F.col("arrival_week") < half).write.partitionBy("arrival_week").parquet(f"{scratch}/landing")
    clean_response_stream(spark, f"{scratch}/landing", rules, f"{scratch}/table", f"{scratch}/ckpt", 1)
    staged.where(F.col("arrival_week") >= half).write.mode("append").partitionBy("arrival_week").parquet(f"{scratch}/landing")
    got = clean_response_stream(spark, f"{scratch}/landing", rules, f"{scratch}/table", f"{scratch}/ckpt", 5)
    assert _rows(got) == _rows(want)
    # Running again from the checkpoint changes nothing.
    again = clean_response_stream(spark, f"{scratch}/landing", rules, f"{scratch}/table", f"{scratch}/ckpt", 5)
    assert _rows(again) == _rows(want)


def test_daily_stream_does_not_depend_on_division(spark, data_root, scratch):
    root = f"{data_root}/odd"
    read_table(spark, root, "survey_2020").repartition(6).write.parquet(f"{scratch}/landing")
    one = daily_response_stream(spark, f"{scratch}/landing", f"{scratch}/t1", f"{scratch}/c1", 1)
    many = daily_response_stream(spark, f"{scratch}/landing", f"{scratch}/t2", f"{scratch}/c2", 1000)
    assert _rows(one) == _rows(many)
    assert one.count() > 0


def test_upload_stream_matches_batch_merge(spark, data_root, scratch):
    root = f"{data_root}/odd"
    # One file per upload, as they arrive.
    read_table(spark, root, "upload_lines").repartition("upload_id").write.partitionBy("upload_id").parquet(f"{scratch}/landing")
    wave = read_table(spark, root, "survey_2020")
    got = ingest_upload_stream(spark, f"{scratch}/landing", wave, f"{scratch}/table", f"{scratch}/ckpt", 2)
    want = merge_uploads_into_wave(spark, root)
    assert _rows(got) == _rows(want)
    # A restart over the same files and checkpoint leaves the table as it is.
    again = ingest_upload_stream(spark, f"{scratch}/landing", wave, f"{scratch}/table", f"{scratch}/ckpt", 2)
    assert _rows(again) == _rows(want)


def test_a_new_checkpoint_on_an_existing_table_loses_nothing(spark, data_root, scratch):
    wave = read_table(spark, f"{data_root}/odd", "survey_2020")
    rules = I.rules(spark, f"{data_root}/odd", "company_size")
    first, second = wave.where("response_id % 2 = 0"), wave.where("response_id % 2 <> 0")
    for n, part in enumerate((first, second)):
        part.write.parquet(f"{scratch}/landing{n}")
        got = clean_response_stream(spark, f"{scratch}/landing{n}", rules, f"{scratch}/table", f"{scratch}/checkpoint{n}")
    want = clean_responses(latest_versions(harmonize_waves({2020: wave}), count_versions=None), rules)
    assert _rows(got) == _rows(want)
