"""A table published as immutable parts plus an append-only commit log.

Every write lands in a fresh folder under `data/`; it becomes visible only
when a commit entry naming it is appended to `_log/`. A commit entry is one
small parquet file written by one job, so a commit is all or nothing.
Readers take, for every part, the path of its newest commit. Hence:

* readers never see a mix of two runs;
* a run that stops before its commit leaves the table as it was, and a rerun
  simply commits again (its earlier partial folder is never read);
* replacing one part (a wave) leaves the other parts alone, and a commit can
  drop the parts that it supersedes;
* a commit may carry a tag (a streaming batch id), so a replayed batch can
  see that it was already committed and skip.

The log is searched by Spark; only the names of the live parts reach the
driver. Superseded folders are kept; removing them is left to a retention job.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("txn", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("path", T.StringType()),  # NULL: the part was dropped
        T.StructField("fmt", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


#: Tables are written once and kept, so they are packed more tightly than by default.
CODEC = "zstd"


class VersionedTable:
    """A versioned table with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def has_tag(self, tag: str) -> bool:
        return not self._log().where(F.col("tag") == tag).isEmpty()

    def paths(self, parts: list[str] | None = None) -> dict[str, str]:
        """Folder of the newest commit of every live part, or of those named."""
        log = self._log()
        if parts is not None:
            log = log.where(F.col("part").isin(parts))
        newest = log.groupBy("part").agg(F.max_by(F.struct("path"), F.struct("seq", "txn")).alias("c"))
        return {r["part"]: r["path"] for r in newest.select("part", "c.path").where("path IS NOT NULL").collect()}

    def read(self, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        paths = list(self.paths(parts).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, parts: dict[str, DataFrame], tag: str | None = None, drop: list[str] | None = None) -> None:
        """Write the parts as parquet and switch to them together; the parts in `drop` disappear with the same commit."""
        written = {}
        for name, df in parts.items():
            path = self.new_path(name)
            df.write.parquet(path, compression=CODEC)
            written[name] = (path, "parquet")
        self.register_many(written, tag, drop)

    def new_path(self, name: str) -> str:
        """A fresh folder for something written outside `commit` (a saved model)."""
        return f"{self.root}/data/{uuid.uuid4().hex}/{_safe(name)}"

    def register(self, part: str, path: str, fmt: str, tag: str | None = None) -> None:
        """Commit a folder that was already written completely (e.g. by an ML writer)."""
        self.register_many({part: (path, fmt)}, tag)

    def register_many(self, parts: dict[str, tuple[str, str]], tag: str | None = None, drop: list[str] | None = None) -> None:
        """Commit several completely written folders together: part -> (path, format)."""
        seq = (self._log().agg(F.max("seq")).first()[0] or 0) + 1
        txn = uuid.uuid4().hex
        rows = [(seq, txn, part, path, fmt, tag) for part, (path, fmt) in parts.items()]
        rows += [(seq, txn, part, None, None, tag) for part in drop or [] if part not in parts]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{self.root}/_log/{seq:020d}-{txn}")


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_=" else "_" for ch in str(name))
