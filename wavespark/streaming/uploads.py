"""Stream uploaded CSV files (stored as lines) into the 2020 wave table, newest version per response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wavespark.operators import uploads as U
from wavespark.plans.uploads import add_uploads, merged_wave, seed_wave
from wavespark.sources.tables import UPLOAD_LINES_SCHEMA
from wavespark.sources.versioned import VersionedTable
from wavespark.streaming.runner import batch_tag, read_landing, run_until_caught_up


def ingest_upload_stream(
    spark: SparkSession,
    landing_dir: str,
    wave: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    schema: T.StructType = UPLOAD_LINES_SCHEMA,
) -> DataFrame:
    """Upsert every arrived upload file into the wave table; malformed lines are quarantined.

    The wave table starts as the given wave. Each file is one upload and never
    spans micro-batches, so a batch always holds whole files (header and data
    lines together).
    """
    table = VersionedTable(spark, f"{table_root}/wave")
    quarantine = VersionedTable(spark, f"{table_root}/quarantine")
    seed_wave(table, wave)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        if table.has_tag(tag):
            return
        tokens = U.tokenize_uploads(batch.select(*UPLOAD_LINES_SCHEMA.fieldNames())).persist()
        try:
            # Same part name on replay, so a repeated quarantine write replaces the earlier one.
            quarantine.commit({tag: U.quarantined_lines(tokens)})
            add_uploads(table, U.parsed_rows(tokens), tag)
        finally:
            tokens.unpersist()

    run_until_caught_up(read_landing(spark, landing_dir, schema, max_files_per_trigger), process, checkpoint_dir)
    return merged_wave(table)
