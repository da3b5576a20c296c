"""Jobs move and keep no more than they need."""

import datetime

from pyspark.sql import functions as F

from wavespark.operators import features as FE
from wavespark.operators.clean import clean_columns, clean_newest, keep_rule
from wavespark.operators.harmonize import harmonize_waves
from wavespark.operators.running import running_totals
from wavespark.operators.sieve import sieve
from wavespark.plans import insights, modeling, survey, uploads
from wavespark.sources.tables import read_table
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir

from .small_survey import write_survey

# Made up: twenty responses, the first of which was edited once.
PAID = [{"response_id": i, "salary": 40_000.0 + 5_000 * i, "level": "Senior" if i % 2 else "Junior"} for i in range(20)]
WAVES = {2020: [*PAID, PAID[0] | {"received_at": datetime.datetime(2021, 1, 2), "salary": 1.0}]}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_brings_versions_together_once(spark, scratch):
    history = survey.response_history(spark, write_survey(spark, scratch, WAVES))
    assert _plan(history).count("Exchange") == 1
    assert history.count() == 21


def test_wave_table_starts_without_seeking_the_newest_versions(spark, scratch):
    wave = read_table(spark, write_survey(spark, scratch, WAVES), "survey_2020")
    table = VersionedTable(spark, f"{scratch}/wave")
    uploads.seed_wave(table, wave)
    uploads.seed_wave(table, wave)
    assert table.read(uploads.WAVE_TABLE_SCHEMA).count() == 21
    merged = {r["response_id"]: r["salary"] for r in uploads.merged_wave(table).collect()}
    assert len(merged) == 20 and merged[0] == 1.0


def test_running_totals_use_all_shuffle_partitions(spark):
    counted = spark.range(1000).select((F.col("id") % 50).alias("g"), F.col("id").alias("v"), F.lit(1).alias("c"))
    totals = running_totals(counted, "g", "v", ["c"])
    assert totals.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_peers_are_chosen_without_looking_at_pay(spark, scratch):
    plan = _plan(insights.locate_pay_among_peers(spark, write_survey(spark, scratch, WAVES)))
    chosen = [line for line in plan.splitlines() if "min_by(" in line]
    assert chosen and not any("position" in line for line in chosen)


def test_the_row_filter_reads_experience_once(spark, scratch):
    wave = read_table(spark, write_survey(spark, scratch, WAVES), "survey_2020")
    kept = clean_columns(harmonize_waves({2020: wave}), []).where(keep_rule()).select("response_id")
    condition = next(line for line in _plan(kept).splitlines() if "Filter" in line and "RLIKE" in line)
    assert condition.count("RLIKE(trim(experience_raw") == 1


def test_kept_features_are_narrow(spark, scratch):
    task = modeling.fit_task(spark, write_survey(spark, scratch, WAVES), FE.HIGH_PAY_FEATURES)
    assert task.features.columns == [*modeling.KEYS, "sal_high", "scaled_features"]
    task.release()


def test_sieve_keeps_every_wanted_key_and_few_others(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id") - 2500).alias("k"), F.col("id").alias("v"))
    wanted = spark.createDataFrame([(None,), (-2499,), *[(k,) for k in range(40)], (10**9,)], "k long")
    marked, others = (df.collect() for df in sieve(rows, wanted, ["k"]))
    assert sorted(r.v for r in [*marked, *others]) == [*range(5000)]
    assert {None, -2499, *range(40)} <= {r.k for r in marked} and len(marked) < 50


def test_only_edited_responses_are_moved_to_find_their_newest_version(spark, scratch):
    wave = read_table(spark, write_survey(spark, scratch, WAVES), "survey_2020")
    newest = clean_newest(harmonize_waves({2020: wave}), [])
    assert {r.response_id: r.salary for r in newest.collect()} == {r["response_id"]: r["salary"] for r in PAID} | {0: 1.0}
    # Below the grouping of whole answers stands the choice of those that were edited.
    grouped = _plan(newest).split("max_by(")[-1]
    assert "LeftSemi" in grouped and "LeftAnti" not in grouped


def test_only_waves_with_changes_are_published_again(spark, data_root):
    root = f"{data_root}/sf0.001"
    changed = {str(r.wave) for r in insights.publish_refresh_changes(spark, root).select("wave").distinct().collect()}
    log = VersionedTable(spark, job_dir(spark, "published_responses", root))._log()
    last = log.agg(F.max("seq")).first()[0]
    assert {r.part for r in log.where(F.col("seq") == last).collect()} == changed == {"2020"}
