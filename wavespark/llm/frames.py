"""Small helpers shared by the operators: blanks, and cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.llm.words import BLANKS
from wavespark.sources.workspace import checkpoint_root, run_dir


def one_blank(text: str) -> Column:
    """The text with every run of blanks as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows as a Parquet table below the session's shared folder, which costs less disk than a checkpoint."""
    folder = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
