"""Read a survey wave from the CSV export of its form, whose headers are the questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavespark.sources.csv_io import CSV_OPTIONS
from wavespark.sources.tables import WAVE_SCHEMAS

_ALL_YEARS = {
    "response_id": "response_id",
    "received_at": "received_at",
    "age": "Age",
    "gender": "Gender",
    "city": "City",
    "work_language": "Main language at work",
    "company_size": "Company size",
    "company_type": "Company type",
}

# Question header of every column, by year. The trailing blank of "Position " is part of the header.
WAVE_HEADERS: dict[int, dict[str, str]] = {
    2018: {
        **_ALL_YEARS,
        "submitted_raw": "Timestamp",
        "position": "Position",
        "experience_raw": "Years of experience",
        "level": "Your level",
        "salary": "Current Salary",
        "salary_prev": "Salary one year ago",
    },
    2019: {
        **_ALL_YEARS,
        "submitted_raw": "Zeitstempel",
        "position": "Position (without seniority)",
        "experience_raw": "Years of experience",
        "level": "Seniority level",
        "salary": "Yearly brutto salary (without bonus and stocks)",
        "salary_prev": "Yearly brutto salary (without bonus and stocks) one year ago. Only answer if staying in same country",
        "bonus": "Yearly bonus",
        "stocks": "Yearly stocks",
        "bonus_prev": "Yearly bonus one year ago. Only answer if staying in same country",
        "stocks_prev": "Yearly stocks one year ago. Only answer if staying in same country",
        "vacation_raw": "Number of vacation days",
        "tech": "Your main technology / programming language",
    },
    2020: {
        **_ALL_YEARS,
        "submitted_raw": "Timestamp",
        "position": "Position ",
        "experience_raw": "Total years of experience",
        "level": "Seniority level",
        "salary": "Yearly brutto salary (without bonus and stocks) in EUR",
        "salary_prev": "Annual brutto salary (without bonus and stocks) one year ago. Only answer if staying in the same country",
        "extras_raw": "Yearly bonus + stocks in EUR",
        "extras_prev_raw": "Annual bonus+stocks one year ago. Only answer if staying in same country",
        "vacation_raw": "Number of vacation days",
        "tech": "Your main technology / programming language",
    },
}


def read_wave_csv(spark: SparkSession, path: str, year: int) -> DataFrame:
    """The wave's declared columns, found by exact header in any order; an empty field is NULL.

    Further columns are ignored; a missing header is an error. Answers may hold
    line breaks, so a file is read by one task: export large waves as several files.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    headers = WAVE_HEADERS[year]
    missing = [h for h in headers.values() if h not in raw.columns]
    if missing:
        raise KeyError(f"{path} lacks the headers {missing}")
    return raw.select(*[F.col(f"`{headers[f.name]}`").cast(f.dataType).alias(f.name) for f in WAVE_SCHEMAS[year].fields])
