"""Late responses uploaded as CSV files, stored one row per physical line.

Lines are tokenised with JVM-side expressions (one regex split on commas
outside double quotes), so parsing runs in whole-stage codegen across all
executors; each line only needs its own upload's header, which is joined in
by upload_id (one small row per upload, so the join can be broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT, decimal_text

# Field order of an uploaded file (the 2020 questionnaire without received_at).
UPLOAD_FIELDS = [
    "response_id",
    "submitted_raw",
    "age",
    "gender",
    "city",
    "position",
    "experience_raw",
    "level",
    "work_language",
    "company_size",
    "company_type",
    "salary",
    "extras_raw",
    "salary_prev",
    "extras_prev_raw",
    "vacation_raw",
    "tech",
]
UPLOAD_NUMERIC = ["age", "salary", "salary_prev"]
META = ["upload_id", "file_name", "uploaded_at", "line_no"]

# A comma with an even number of quotes after it lies outside any quoted field.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def clean_line(c: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & F.startswith(x, F.lit('"')) & F.endswith(x, F.lit('"'))
    inner = F.regexp_replace(F.regexp_replace(x, '^"', ""), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).when(x == "", F.lit(None)).otherwise(x)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line: quotes removed, "" -> ", empty -> NULL, nothing trimmed."""
    return F.transform(F.split(line, _COMMA_OUTSIDE_QUOTES, -1), _unquote)


def _odd_quotes(line: Column) -> Column:
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2) == 1


def tokenize_uploads(lines: DataFrame, n_fields: int = len(UPLOAD_FIELDS)) -> DataFrame:
    """Data lines of every upload with their fields and, if malformed, the reason."""
    text = lines.select(*META, F.col("line"), clean_line(F.col("line")).alias("text"))
    headers = text.where(F.col("line_no") == 1).select("upload_id", F.col("text").alias("_header"))
    body = (
        text.where(F.col("line_no") > 1)
        .join(headers, "upload_id", "left")
        .where((F.col("text") != "") & (F.col("_header").isNull() | (F.col("text") != F.col("_header"))))
    )
    fields = split_fields(F.col("text"))
    first = fields[0]
    reason = (
        F.when(_odd_quotes(F.col("text")), F.lit("unbalanced_quote"))
        .when(F.size(fields) != n_fields, F.lit("field_count"))
        .when(~F.coalesce(first.rlike(INTEGER_TEXT), F.lit(False)) | first.try_cast("bigint").isNull(), F.lit("bad_response_id"))
    )
    return body.select(*META, "line", fields.alias("fields"), reason.alias("reason"))


def parsed_rows(tokens: DataFrame) -> DataFrame:
    """Well-formed lines as typed rows (decimal text read for age and pay)."""
    good = tokens.where(F.col("reason").isNull())
    cols = []
    for i, name in enumerate(UPLOAD_FIELDS):
        f = F.col("fields")[i]
        if name == "response_id":
            f = f.try_cast("bigint")
        elif name in UPLOAD_NUMERIC:
            f = decimal_text(f)
        cols.append(f.alias(name))
    return good.select(*META, *cols)


def quarantined_lines(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.col("reason").isNotNull()).select(*META, "reason", "line")


def header_fields(lines: DataFrame) -> DataFrame:
    """(upload_id, position, column_name) of every upload's header line."""
    header = lines.where(F.col("line_no") == 1).select("upload_id", split_fields(clean_line(F.col("line"))).alias("h"))
    return header.select("upload_id", F.posexplode("h").alias("pos", "column_name")).select(
        "upload_id", (F.col("pos") + 1).alias("position"), "column_name"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per upload and column: the narrowest of int, bigint, double, string that fits every value."""
    tokens = tokenize_uploads(lines).where(F.col("reason").isNull())
    cells = tokens.select("upload_id", F.posexplode("fields").alias("pos", "v")).where(F.col("v").isNotNull())
    whole = F.col("v").rlike(INTEGER_TEXT)
    stats = cells.groupBy("upload_id", (F.col("pos") + 1).alias("position")).agg(
        F.bool_and(whole & F.col("v").try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(whole & F.col("v").try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(F.col("v").rlike(DECIMAL_TEXT)).alias("_double"),
    )
    inferred = (
        F.when(F.col("_int"), "int").when(F.col("_bigint"), "bigint").when(F.col("_double"), "double").otherwise("string")
    )
    return (
        header_fields(lines)
        .join(stats, ["upload_id", "position"], "left")
        .select("upload_id", "position", "column_name", inferred.alias("inferred_type"))
    )


MERGED_COLUMNS = [
    "response_id",
    "version_at",
    "source",
    "submitted_raw",
    "age",
    "gender",
    "city",
    "position",
    "experience_raw",
    "level",
    "work_language",
    "company_size",
    "company_type",
    "salary",
    "salary_prev",
    "extras_raw",
    "extras_prev_raw",
    "vacation_raw",
    "tech",
]
_ANSWERS = MERGED_COLUMNS[3:]


def survey_candidates(wave: DataFrame) -> DataFrame:
    """Rows of the wave table as merge candidates (answers unchanged)."""
    return wave.select(
        "response_id", F.col("received_at").alias("version_at"), F.lit("survey").alias("source"), *_ANSWERS,
        F.lit(None).cast("bigint").alias("upload_id"), F.lit(None).cast("int").alias("line_no"),
    )


def upload_candidates(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "response_id", F.col("uploaded_at").alias("version_at"), F.lit("upload").alias("source"), *_ANSWERS,
        "upload_id", "line_no",
    )


def candidate_order(version: str = "version_at") -> Column:
    """Newest version first; ties go to uploads, then to the later upload_id and line_no."""
    return F.struct(
        F.col(version),
        F.when(F.col("source") == "upload", 1).otherwise(0),
        F.coalesce(F.col("upload_id"), F.lit(-(2**63)).cast("bigint")),
        F.coalesce(F.col("line_no"), F.lit(-1)),
    )
