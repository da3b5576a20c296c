"""Stream 2020 survey exports: a cleaned latest-version table and daily response counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.functions.parsing import event_day_utc, event_time_utc
from wavespark.operators.clean import CLEAN_COLUMNS, clean_columns, keep_rule
from wavespark.operators.harmonize import WAVE_LAYOUTS, harmonize_wave
from wavespark.plans.publish import CLEAN_SCHEMA
from wavespark.plans.upsert import append_newest, read_newest
from wavespark.sources.tables import WAVE_SCHEMAS
from wavespark.sources.versioned import VersionedTable
from wavespark.streaming.runner import batch_tag, read_landing, run_until_caught_up

# Stored per response: its newest version, cleaned, and whether that version passes.
LATEST_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("passes", T.BooleanType())])


def _newest() -> Column:
    return F.col("received_at")


def clean_response_stream(
    spark: SparkSession,
    landing_dir: str,
    size_rules: list[tuple[str, str]],
    table_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    schema: T.StructType = WAVE_SCHEMAS[2020],
) -> DataFrame:
    """Cleaned 2020 responses, one row per response whose newest version passes the rules.

    The stored table keeps the newest version of every response, passing or
    not, so a newer failing edit removes the response and an older version
    arriving late never replaces a newer one. Lateness never discards a row.
    """
    table = VersionedTable(spark, f"{table_root}/latest")

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        if table.has_tag(tag):
            return
        h = harmonize_wave(batch.select(*schema.fieldNames()), WAVE_LAYOUTS[2020])
        rows = clean_columns(h, size_rules).withColumn("passes", F.coalesce(keep_rule(), F.lit(False)))
        append_newest(table, rows, LATEST_SCHEMA, "response_id", _newest, tag)

    run_until_caught_up(read_landing(spark, landing_dir, schema, max_files_per_trigger), process, checkpoint_dir)
    return read_newest(table, LATEST_SCHEMA, "response_id", _newest).where(F.col("passes")).select(*CLEAN_COLUMNS)


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("late", T.BooleanType()),
    ]
)

# Versions arriving later than this after their submission are counted as late, not as responses.
LATENESS_LIMIT_SECONDS = 3 * 24 * 3600


def daily_response_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    lateness_seconds: int = LATENESS_LIMIT_SECONDS,
    schema: T.StructType = WAVE_SCHEMAS[2020],
) -> DataFrame:
    """Responses, on-time versions and late versions per UTC submission day.

    Every micro-batch appends its distinct versions, as four narrow columns.
    Repeats across batches collapse when the days are counted, on reading, so
    the result does not depend on how the stream was divided.
    """
    versions = VersionedTable(spark, f"{table_root}/versions")

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        if versions.has_tag(tag):
            return
        h = harmonize_wave(batch.select(*schema.fieldNames()), WAVE_LAYOUTS[2020])
        event = event_time_utc("submitted_raw", "/")
        v = (
            h.dropDuplicates(["response_id", "received_at"])
            .where(event.isNotNull())
            .select(
                "response_id",
                "received_at",
                event_day_utc("submitted_raw", "/").alias("day"),
                ((F.unix_micros("received_at") - F.unix_micros(event)) > lateness_seconds * 1_000_000).alias("late"),
            )
        )
        versions.commit({tag: v}, tag)

    run_until_caught_up(read_landing(spark, landing_dir, schema, max_files_per_trigger), process, checkpoint_dir)
    return daily_counts(versions.read(VERSION_SCHEMA))


def daily_counts(versions: DataFrame) -> DataFrame:
    v = versions.dropDuplicates(["response_id", "received_at"])
    on_time = ~F.col("late")
    return v.groupBy("day").agg(
        F.count_distinct(F.when(on_time, F.col("response_id"))).alias("responses"),
        F.count_if(on_time).alias("versions"),
        F.count_if(F.col("late")).alias("late_versions"),
    )
