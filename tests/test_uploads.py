"""Uploaded CSV lines: tokenising, quarantine, type inference and the newest-version merge.

All lines below are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from wavespark.operators import uploads as U
from wavespark.operators.dedup import latest_versions
from wavespark.sources.tables import UPLOAD_LINES_SCHEMA

HEADER = '﻿Response ID,Submitted at,Age,Gender,City,"Role ",Years,Level,Lang,Size,Type,Base,"Bonus, equity",Prev,"Prev bonus, equity",Vacation,Tech'
GOOD = '11,01/12/2020 07:15:44,36,Male,"Köln, Süd",,13,Senior,English,up to 10,Product,51500,2000,,1500,25,Java'
QUOTED = '12,02/12/2020 07:15:44,30.0,Female," Berlin ","He said ""hi""",2,Junior,German,10-50,Startup,60000.0,,,,30,Python '


def _lines(spark, upload_id, lines, at="2021-01-02 03:04:05"):
    ts = datetime.datetime.fromisoformat(at)
    rows = [(upload_id, f"file_{upload_id}.csv", ts, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)


def test_tokenize_parses_quotes_and_quarantines(spark):
    lines = [
        HEADER,
        GOOD + "\r",
        QUOTED,
        HEADER.lstrip("﻿"),
        "",
        '13,"unbalanced,36,Male',
        "14,too,few",
        "x15,01/12/2020 07:15:44,36,Male,K,,13,Senior,English,up to 10,Product,51500,2000,,1500,25,Java",
    ]
    tokens = U.tokenize_uploads(_lines(spark, 1, lines))
    reasons = {r.line_no: r.reason for r in tokens.collect()}
    assert reasons == {2: None, 3: None, 6: "unbalanced_quote", 7: "field_count", 8: "bad_response_id"}
    parsed = {r.response_id: r for r in U.parsed_rows(tokens).collect()}
    assert parsed[11].city == "Köln, Süd" and parsed[11].position is None and parsed[11].tech == "Java"
    assert parsed[11].age == 36.0 and parsed[11].salary == 51500.0 and parsed[11].salary_prev is None
    assert parsed[12].city == " Berlin " and parsed[12].position == 'He said "hi"' and parsed[12].tech == "Python "
    assert parsed[12].extras_raw is None and parsed[12].salary == 60000.0
    assert U.quarantined_lines(tokens).count() == 3


def test_infer_column_types(spark):
    lines = [HEADER, GOOD, QUOTED.replace("12,", "99999999999,", 1)]
    got = {r.position: (r.column_name, r.inferred_type) for r in U.infer_column_types(_lines(spark, 7, lines)).collect()}
    assert got[1] == ("Response ID", "bigint")
    assert got[3] == ("Age", "double")
    assert got[6] == ("Role ", "string")
    assert got[14] == ("Prev", "string")
    assert got[13] == ("Bonus, equity", "int")
    assert got[16] == ("Vacation", "int")


def test_newest_candidate_tie_rules(spark):
    base = datetime.datetime(2021, 1, 1)
    schema = "response_id long, version_at timestamp, source string, upload_id long, line_no int, tag string"
    rows = [
        (1, base, "survey", None, None, "survey"),
        (1, base, "upload", 5, 2, "upload5"),
        (1, base, "upload", 5, 3, "upload5-line3"),
        (2, base + datetime.timedelta(seconds=1), "survey", None, None, "newer survey"),
        (2, base, "upload", 9, 9, "older upload"),
    ]
    df = spark.createDataFrame(rows, schema)
    answers = [c for c in U.MERGED_COLUMNS[3:]]
    for c in answers:
        df = df.withColumn(c, F.col("tag") if c == "city" else F.lit(None).cast("double" if c in ("age", "salary", "salary_prev") else "string"))
    got = {r.response_id: r.city for r in latest_versions(df, "response_id", U.candidate_order(), count_versions=None).collect()}
    assert got == {1: "upload5-line3", 2: "newer survey"}
