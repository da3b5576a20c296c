"""Declared schemas of the raw survey tables and a checked reader.

Raw tables are read with their declared schema; a declared column that the
stored table lacks is an error rather than a silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

_COMMON = [
    ("response_id", _L),
    ("received_at", T.TimestampType()),
    ("submitted_raw", _S),
    ("age", _D),
    ("gender", _S),
    ("city", _S),
    ("position", _S),
    ("experience_raw", _S),
    ("level", _S),
    ("work_language", _S),
    ("company_size", _S),
    ("company_type", _S),
    ("salary", _D),
    ("salary_prev", _D),
]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WAVE_SCHEMAS: dict[int, T.StructType] = {
    2018: _schema(_COMMON),
    2019: _schema(
        _COMMON
        + [("bonus", _D), ("stocks", _D), ("bonus_prev", _D), ("stocks_prev", _D), ("vacation_raw", _S), ("tech", _S)]
    ),
    2020: _schema(
        _COMMON + [("extras_raw", _S), ("extras_prev_raw", _S), ("vacation_raw", _S), ("tech", _S)]
    ),
}

UPLOAD_LINES_SCHEMA = _schema(
    [
        ("upload_id", _L),
        ("file_name", _S),
        ("uploaded_at", T.TimestampType()),
        ("line_no", T.IntegerType()),
        ("line", _S),
    ]
)

RECODE_RULES_SCHEMA = _schema(
    [
        ("rule_id", _L),
        ("field", _S),
        ("mode", _S),
        ("seq", T.IntegerType()),
        ("pattern", _S),
        ("replacement", _S),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "survey_2018": WAVE_SCHEMAS[2018],
    "survey_2019": WAVE_SCHEMAS[2019],
    "survey_2020": WAVE_SCHEMAS[2020],
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "recode_rules": RECODE_RULES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet with a declared schema, failing when a declared column is missing."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise KeyError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(root, name), TABLE_SCHEMAS[name])


def read_waves(spark: SparkSession, root: str, years=(2018, 2019, 2020)) -> dict[int, DataFrame]:
    return {y: read_table(spark, root, f"survey_{y}") for y in years}
