"""Publishing jobs: the yearly refresh, the CSV export and appending a wave.

All outputs go through `VersionedTable`, so a reader sees either the previous
complete output or the new one, and a rerun after a stop at any point ends
with exactly one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wavespark.operators.clean import CLEAN_COLUMNS, clean_responses
from wavespark.operators.harmonize import UNIFIED_COLUMNS, harmonize_waves
from wavespark.plans import inputs as I
from wavespark.sources.csv_io import read_csv, write_csv
from wavespark.sources.versioned import CODEC, VersionedTable
from wavespark.sources.workspace import job_dir, run_dir

_TYPES = {
    "response_id": T.LongType(),
    "wave": T.IntegerType(),
    "received_at": T.TimestampType(),
    "submitted_on": T.DateType(),
    "age": T.IntegerType(),
    "is_male": T.BooleanType(),
    "experience": T.IntegerType(),
    "vacation_days": T.IntegerType(),
    "salary": T.DoubleType(),
    "salary_prev": T.DoubleType(),
    "total_comp": T.DoubleType(),
    "total_comp_prev": T.DoubleType(),
}

CLEAN_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in CLEAN_COLUMNS])

_UNIFIED_TYPES = {**_TYPES, "age": T.DoubleType()}
UNIFIED_SCHEMA = T.StructType([T.StructField(c, _UNIFIED_TYPES.get(c, T.StringType())) for c in UNIFIED_COLUMNS])


def export_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned responses as headered CSV (no row index) and read them back."""
    path = f"{run_dir(spark, 'export_cleaned_csv')}/cleaned_csv"
    write_csv(I.cleaned(spark, root).select(*CLEAN_COLUMNS), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def publish_cleaned(spark: SparkSession, waves: dict[int, DataFrame], size_rules, target: VersionedTable) -> DataFrame:
    """Clean the waves and publish the table and its CSV export in one commit.

    The cleaning runs once: the CSV is written from the just-written parquet
    table, and both become visible together when the commit is appended.
    """
    return publish_with_csv(clean_responses(harmonize_waves(waves), size_rules), target)


def publish_with_csv(df: DataFrame, target: VersionedTable) -> DataFrame:
    """Write df once as parquet, export that as CSV, and switch to both together."""
    table_path, csv_path = target.new_path("table"), target.new_path("csv")
    df.write.parquet(table_path, compression=CODEC)
    written = df.sparkSession.read.schema(df.schema).parquet(table_path)
    write_csv(written, csv_path)
    target.register_many({"table": (table_path, "parquet"), "csv": (csv_path, "csv")})
    return written


def survey_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Yearly run: read the raw waves, clean them, publish the table and CSV atomically."""
    target = VersionedTable(spark, job_dir(spark, "survey_batch_refresh", root))
    return publish_cleaned(spark, I.waves(spark, root), I.rules(spark, root, "company_size"), target)


def load_wave(table: VersionedTable, year: int, harmonized_wave: DataFrame) -> None:
    """Replace one wave's part of the unified table as one unit (reruns leave one copy)."""
    table.commit({str(year): harmonized_wave.select(*UNIFIED_COLUMNS)})


def incremental_wave_append(spark: SparkSession, root: str) -> DataFrame:
    """Start from 2018 and 2019, load 2020, load 2020 again: each wave is present once."""
    table = VersionedTable(spark, run_dir(spark, "incremental_wave_append"))
    ws = I.waves(spark, root)
    table.commit({str(y): harmonize_waves({y: ws[y]}).select(*UNIFIED_COLUMNS) for y in (2018, 2019)})
    load_wave(table, 2020, harmonize_waves({2020: ws[2020]}))
    load_wave(table, 2020, harmonize_waves({2020: ws[2020]}))
    return table.read(UNIFIED_SCHEMA)
