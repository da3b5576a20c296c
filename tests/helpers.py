import datetime
import decimal
import math

import duckdb

TABLES = ["survey_2018", "survey_2019", "survey_2020", "recode_rules", "upload_lines"]


def duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)
