"""Keep a table holding the newest version of every key, fed batch by batch.

A batch appends its own newest rows as one part, so it writes in proportion to
its own size. A table can start from rows in any number of versions. Reading picks the newest row per key over all parts (one grouped
`max_by`, combined map-side). `compact` rewrites the parts as a single one and
belongs in a job of its own, run as often as reading many parts costs too much.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.operators.dedup import latest_versions
from wavespark.sources.versioned import VersionedTable


def append_rows(table: VersionedTable, batch: DataFrame, schema: T.StructType, tag: str | None = None) -> bool:
    """Append `batch` as it is; returns False when `tag` was already appended."""
    if tag is not None and table.has_tag(tag):
        return False
    table.commit({tag or uuid.uuid4().hex: batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])}, tag)
    return True


def append_newest(
    table: VersionedTable, batch: DataFrame, schema: T.StructType, key: str, order: Callable[[], Column], tag: str | None = None
) -> bool:
    """Append the newest row per key of `batch`; returns False when `tag` was already appended."""
    if tag is not None and table.has_tag(tag):
        return False
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    newest = latest_versions(rows, key, order(), count_versions=None)
    table.commit({tag or uuid.uuid4().hex: newest.select(*schema.fieldNames())}, tag)
    return True


def read_newest(table: VersionedTable, schema: T.StructType, key: str, order: Callable[[], Column]) -> DataFrame:
    """The newest row of every key."""
    return latest_versions(table.read(schema), key, order(), count_versions=None).select(*schema.fieldNames())


def compact(table: VersionedTable, schema: T.StructType, key: str, order: Callable[[], Column]) -> None:
    """Replace the parts present now by one part with the newest row of every key."""
    parts = list(table.paths())
    newest = latest_versions(table.read(schema, parts), key, order(), count_versions=None)
    table.commit({uuid.uuid4().hex: newest.select(*schema.fieldNames())}, drop=parts)
