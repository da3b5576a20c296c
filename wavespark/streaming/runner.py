"""Run a file stream to the end of what has arrived, merging each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process every file that has arrived, then stop (restartable from `checkpoint_dir`)."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_tag(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Names a micro-batch by its stream and number. The stream's id is kept in its checkpoint, so a
    replayed batch keeps its name, and the batches of a new checkpoint never pass for earlier ones."""
    stream = spark.read.json(f"{checkpoint_dir}/metadata").first()["id"]
    return f"{stream}-{batch_id}"
