"""Late responses uploaded as CSV files: ingest, merge into the 2020 wave, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.operators import uploads as U
from wavespark.operators.clean import clean_newest, clean_responses
from wavespark.operators.features import prepare_model_table
from wavespark.operators.harmonize import WAVE_LAYOUTS, harmonize_wave
from wavespark.operators.models import positive_probability
from wavespark.plans import inputs as I
from wavespark.plans.modeling import load_high_pay
from wavespark.plans.publish import publish_with_csv
from wavespark.plans.upsert import append_newest, append_rows, read_newest
from wavespark.sources.tables import read_table
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir, run_dir

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        *[
            T.StructField(c, T.LongType() if c == "response_id" else T.DoubleType() if c in U.UPLOAD_NUMERIC else T.StringType())
            for c in U.UPLOAD_FIELDS
        ],
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The merged wave table keeps the tie-break columns so reruns decide ties the same way.
WAVE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("version_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        *[
            T.StructField(c, T.DoubleType() if c in ("age", "salary", "salary_prev") else T.StringType())
            for c in U.MERGED_COLUMNS[3:]
        ],
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)


def ingest_lines(spark: SparkSession, lines: DataFrame, out: VersionedTable, tag: str | None = None) -> DataFrame:
    """Parse upload lines, commit parsed rows and quarantined lines together, return parsed rows."""
    tokens = U.tokenize_uploads(lines)
    out.commit({"parsed": U.parsed_rows(tokens), "quarantine": U.quarantined_lines(tokens)}, tag=tag)
    return out.read(PARSED_SCHEMA, parts=["parsed"])


def ingest_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Good lines of every uploaded file as typed rows; malformed lines go to quarantine."""
    out = VersionedTable(spark, run_dir(spark, "ingest_upload_files"))
    return ingest_lines(spark, read_table(spark, root, "upload_lines"), out)


def csv_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type of every column of every uploaded file, inferred from its data."""
    return U.infer_column_types(read_table(spark, root, "upload_lines"))


def seed_wave(table: VersionedTable, wave: DataFrame) -> None:
    """Start the wave table from the exported wave, once. Reading picks the newest versions, so they aren't sought here."""
    append_rows(table, U.survey_candidates(wave), WAVE_TABLE_SCHEMA, tag="seed")


def add_uploads(table: VersionedTable, parsed: DataFrame, tag: str | None = None) -> None:
    """Append parsed uploads. Adding the same uploads again changes nothing, as the newest version wins."""
    append_newest(table, U.upload_candidates(parsed), WAVE_TABLE_SCHEMA, "response_id", U.candidate_order, tag)


def merged_wave(table: VersionedTable) -> DataFrame:
    """Every response of the wave table in its newest version."""
    return read_newest(table, WAVE_TABLE_SCHEMA, "response_id", U.candidate_order).select(*U.MERGED_COLUMNS)


def wave_with_uploads(spark: SparkSession, root: str) -> VersionedTable:
    """The wave table of 2020 with the late uploads added; malformed lines are quarantined."""
    work = run_dir(spark, "merge_uploads_into_wave")
    parsed = ingest_lines(spark, read_table(spark, root, "upload_lines"), VersionedTable(spark, f"{work}/ingest"))
    wave = read_table(spark, root, "survey_2020")
    table = VersionedTable(spark, f"{work}/wave_2020")
    seed_wave(table, wave)
    add_uploads(table, parsed)
    return table


def merge_uploads_into_wave(spark: SparkSession, root: str) -> DataFrame:
    """The 2020 wave with every response in its newest version, uploads included."""
    return merged_wave(wave_with_uploads(spark, root))


def refresh_with_late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Each response once, in its newest version with late uploads merged in, cleaned and published with its CSV export."""
    rules = I.rules(spark, root, "company_size")
    candidates = wave_with_uploads(spark, root).read(WAVE_TABLE_SCHEMA).withColumnRenamed("version_at", "received_at")
    order = ("source", "upload_id", "line_no")
    merged = clean_newest(harmonize_wave(candidates, WAVE_LAYOUTS[2020], also=order), rules, U.candidate_order("received_at"), also=order)
    earlier = clean_newest(I.harmonized(spark, root, (2018, 2019)), rules).withColumn("source", F.lit("survey"))
    newest = earlier.unionByName(merged.drop("upload_id", "line_no"))
    return publish_with_csv(newest, VersionedTable(spark, job_dir(spark, "refresh_with_late_uploads", root)))


def score_uploads(spark: SparkSession, root: str, merged: DataFrame) -> DataFrame:
    """Uploaded responses harmonised, cleaned and scored by the saved high-pay model."""
    uploads = merged.where(F.col("source") == "upload").withColumnRenamed("version_at", "received_at")
    h = harmonize_wave(uploads, WAVE_LAYOUTS[2020])
    cleaned = clean_responses(h, I.rules(spark, root, "company_size"))
    rows = prepare_model_table(cleaned, I.rules(spark, root, "company_type"))
    model = load_high_pay(spark, root)
    scored = positive_probability(model.transform(rows))
    return scored.select("response_id", F.col("p1").alias("probability"), F.col("pred1").alias("prediction"))


def high_pay_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scores of newly uploaded responses from the saved high-pay model, written to a table."""
    merged = merge_uploads_into_wave(spark, root)
    scores = score_uploads(spark, root, merged)
    out = VersionedTable(spark, run_dir(spark, "high_pay_batch_scoring"))
    out.commit({"scores": scores})
    return out.read(T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]))
