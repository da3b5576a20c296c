"""CSV in and out with settings that make the round trip lossless.

Quotes are escaped by doubling them, blanks are never trimmed (answers and a
header depend on trailing blanks), NULL is an empty field, dates are ISO
days and timestamps ISO instants with microseconds and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, one file per partition."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema. multiLine keeps quoted line breaks intact
    (at the cost of one task per file); switch it off for files known to have none."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
