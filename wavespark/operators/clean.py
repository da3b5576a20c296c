"""Cleaning rules for harmonised survey responses.

`clean_columns` derives the typed columns; `clean_responses` adds the row
filters. Both are narrow projections and filters (no shuffle), and the
filters sit directly above the scans so Catalyst pushes what it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.functions.parsing import day_first_date, gender_flag, text_to_int, truncate_int
from wavespark.functions.recode import whole_value_recode
from wavespark.operators.sieve import sieve

# Upper limits of the outlier rules; a value exactly at the limit is kept.
PAY_LIMIT = 500_000.0
EXPERIENCE_LIMIT = 50
# Age written for an unknown (NULL or 0) age.
UNKNOWN_AGE = 31

CLEAN_COLUMNS = [
    "response_id",
    "wave",
    "received_at",
    "submitted_on",
    "age",
    "is_male",
    "city",
    "position",
    "experience",
    "level",
    "work_language",
    "company_size",
    "company_type",
    "salary",
    "salary_prev",
    "total_comp",
    "total_comp_prev",
    "vacation_days",
    "tech",
    "tech_canonical",
]


def repaired_age(age: Column) -> Column:
    a = truncate_int(age)
    return F.when(a.isNull() | (a == 0), F.lit(UNKNOWN_AGE)).otherwise(a)


def replace_sentinel(df: DataFrame, columns: list[str], sentinel: float, replacement: float) -> DataFrame:
    """Replace a number that stands for unknown, in the listed numeric columns only. NULL stays NULL."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    wrong = [c for c in columns if c not in numeric]
    if wrong:
        raise ValueError(f"not numeric columns of the table: {wrong}")
    return df.withColumns(
        {c: F.when(F.col(c) == sentinel, F.lit(replacement)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c in columns}
    )


def clean_columns(h: DataFrame, size_rules: list[tuple[str, str]], keep_raw: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed, recoded columns of every harmonised row (no rows dropped)."""
    derived = {
        "submitted_on": day_first_date("submitted_raw"),
        "age": repaired_age(F.col("age")),
        "is_male": gender_flag("gender"),
        "experience": text_to_int("experience_raw"),
        "company_size": whole_value_recode("company_size", size_rules),
        "vacation_days": text_to_int("vacation_raw"),
        "tech_canonical": F.col("tech"),
    }
    out = [derived.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS]
    if keep_raw:
        out += [F.col(c) for c in ("submitted_raw", "gender", "experience_raw", "vacation_raw")]
    return h.select(*out, *also)


def keep_rule() -> Column:
    """The row filter of the cleaning: known gender, present and capped pay and experience.

    NULL is never within a limit. Each column stands here once, because a filter parses its text anew wherever it stands.
    """
    return (
        F.col("is_male").isNotNull()
        & (F.col("salary") <= PAY_LIMIT)
        & (F.col("total_comp") <= PAY_LIMIT)
        & (F.col("experience") <= EXPERIENCE_LIMIT)
    )


def clean_responses(h: DataFrame, size_rules: list[tuple[str, str]], keep_raw: bool = False) -> DataFrame:
    return clean_columns(h, size_rules, keep_raw).where(keep_rule())


def clean_newest(
    h: DataFrame, size_rules: list[tuple[str, str]], order: str | Column = "received_at", also: tuple[str, ...] = ()
) -> DataFrame:
    """Each response once, cleaned, in its newest version by `order`; without a row if that version fails the rules.

    Only responses with several versions are moved; one that stands alone is its newest version wherever it is.
    Answers are typed before versions meet, and those of failing versions left out, so that less has to be moved.
    """
    several = h.groupBy("response_id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    edited, single = sieve(h, several, ["response_id"])
    typed = clean_columns(edited, size_rules, also=also).drop("tech_canonical")
    answers = F.struct(*[c for c in typed.columns if c != "response_id"])
    newest = typed.groupBy("response_id").agg(F.max_by(F.when(keep_rule(), answers), order).alias("_newest"))
    rows = newest.where(F.col("_newest").isNotNull()).select("response_id", "_newest.*")
    rows = rows.withColumn("tech_canonical", F.col("tech")).select(*CLEAN_COLUMNS, *also)
    return clean_columns(single, size_rules, also=also).where(keep_rule()).unionByName(rows)


def drop_outliers(h: DataFrame, columns=("salary", "total_comp"), limit: float = PAY_LIMIT) -> DataFrame:
    """Keep rows whose columns are all present and at most `limit` (NULL and NaN go)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) <= limit)
    return h.where(cond)


def list_outliers(h: DataFrame) -> DataFrame:
    """One row per row and broken limit (value at or above it); NULLs are never listed."""
    experience = text_to_int("experience_raw").cast("double")
    checks = F.array(
        F.struct(F.lit("salary").alias("rule"), F.col("salary").alias("value"), F.lit(PAY_LIMIT).alias("limit")),
        F.struct(F.lit("total_comp").alias("rule"), F.col("total_comp").alias("value"), F.lit(PAY_LIMIT).alias("limit")),
        F.struct(F.lit("experience").alias("rule"), experience.alias("value"), F.lit(float(EXPERIENCE_LIMIT)).alias("limit")),
    )
    return (
        h.select("response_id", "wave", "received_at", F.explode(checks).alias("c"))
        .where(F.col("c.value") >= F.col("c.limit"))
        .select("response_id", "wave", "received_at", "c.rule", "c.value")
    )


REJECT_RULES = ["bad_date", "bad_gender", "no_salary", "salary_cap", "total_cap", "bad_experience"]


def validate_rows(h: DataFrame) -> DataFrame:
    """Rows that break at least one cleaning rule, with the rules' names.

    `rejected` is true unless the only problem is an unreadable date, which the
    cleaning turns into NULL instead of dropping the row.
    """
    exp = text_to_int("experience_raw")
    flags = {
        "bad_date": day_first_date("submitted_raw").isNull(),
        "bad_gender": gender_flag("gender").isNull(),
        "no_salary": F.col("salary").isNull(),
        "salary_cap": F.col("salary") > PAY_LIMIT,
        "total_cap": F.col("total_comp").isNull() | (F.col("total_comp") > PAY_LIMIT),
        "bad_experience": exp.isNull() | (exp > EXPERIENCE_LIMIT),
    }
    names = sorted(REJECT_RULES)
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(flags[n], F.lit(False)), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    return (
        h.select("response_id", "wave", "received_at", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .withColumn("rejected", F.exists("reasons", lambda r: r != F.lit("bad_date")))
    )
