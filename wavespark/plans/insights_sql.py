"""Reference SQL (DuckDB dialect) of the jobs that compare and repair answers, over the raw tables."""

from __future__ import annotations

from wavespark.plans.reference_sql import CLEAN_COLUMNS, LATEST_CLEAN, REFERENCE_SQL, q_with

MERGED = f"""{LATEST_CLEAN},
once AS (
  SELECT l.* REPLACE (coalesce(t.replacement, l.company_type) AS company_type, lower(nfc_normalize(trim(l.city))) AS city)
  FROM latest_clean l LEFT JOIN type_rules t ON l.company_type = t.pattern
)"""

REPAIR_MONTHLY_SALARIES_SQL = q_with(
    LATEST_CLEAN
    + """,
judged AS (
  SELECT *, list_sort(list(salary) OVER (PARTITION BY wave, level))[CAST(ceil(count(*) OVER (PARTITION BY wave, level) / 2) AS BIGINT)] AS m
  FROM latest_clean
),
marked AS (SELECT *, salary > 0 AND m > 0 AND 12 * salary > m / sqrt(12) AND 12 * salary < m * sqrt(12) AS was_monthly FROM judged)""",
    """SELECT response_id, wave, level, CASE WHEN was_monthly THEN 12 * salary ELSE salary END AS salary,
       total_comp + CASE WHEN was_monthly THEN 11 * salary ELSE 0 END AS total_comp, was_monthly FROM marked""",
)

WAVE_DISTRIBUTION_SHIFT_SQL = q_with(
    LATEST_CLEAN
    + ",\nvals AS ("
    + " UNION ALL ".join(f"SELECT '{a}' AS answer, wave, CAST({a} AS DOUBLE) AS x FROM latest_clean WHERE {a} IS NOT NULL" for a in ("age", "experience", "vacation_days", "salary", "total_comp"))
    + """),
asked AS (SELECT * FROM (SELECT DISTINCT unnest(['age', 'experience', 'vacation_days', 'salary', 'total_comp']) AS answer), (SELECT unnest([2019, 2020]) AS wave)),
counts AS (SELECT a.answer, a.wave, x, count(*) FILTER (WHERE v.wave = a.wave) AS c, count(*) FILTER (WHERE v.wave < a.wave) AS b
           FROM asked a JOIN vals v ON v.answer = a.answer AND v.wave IN (a.wave, a.wave - 1) GROUP BY ALL),
sizes AS (SELECT answer, wave, sum(c) AS n, sum(b) AS n_before FROM counts GROUP BY ALL),
gaps AS (SELECT answer, wave, abs(sum(c) OVER w / nullif(n, 0) - sum(b) OVER w / nullif(n_before, 0)) AS gap, lead(x) OVER w - x AS step
         FROM counts JOIN sizes USING (answer, wave) WINDOW w AS (PARTITION BY answer, wave ORDER BY x))""",
    """SELECT answer, CAST(wave AS INTEGER) AS wave, CAST(coalesce(any_value(n_before), 0) AS BIGINT) AS n_before, CAST(coalesce(any_value(n), 0) AS BIGINT) AS n,
       max(gap) AS max_gap, CASE WHEN max(gap) IS NOT NULL THEN coalesce(sum(gap * step), 0) END AS moved
FROM asked LEFT JOIN sizes USING (answer, wave) LEFT JOIN gaps USING (answer, wave) GROUP BY answer, wave""",
)

_QUARTILES = ", ".join(f"list_sort(list(total_comp))[CAST(ceil(count(*) * {k} / 4) AS BIGINT)] AS {name}" for k, name in ((1, "p25"), (2, "median"), (3, "p75")))
PUBLISH_PAY_CUBE_SQL = q_with(
    MERGED,
    f"""SELECT array_to_string(list_filter([CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(company_type) = 0 THEN 'company_type' END,
       CASE WHEN grouping(level) = 0 THEN 'level' END, CASE WHEN grouping(wave) = 0 THEN 'wave' END], lambda x: x IS NOT NULL), ',') AS grouped_by,
       wave, level, company_type, city, count(*) AS responses, {_QUARTILES}
FROM once GROUP BY CUBE (city, company_type, level, wave) HAVING count(*) >= 5""",
)

_GROUPS = {"company_type": "wave, level, city, company_type", "city": "wave, level, city", "level": "wave, level", "wave": "wave"}
LOCATE_PAY_AMONG_PEERS_SQL = q_with(
    MERGED
    + ",\nplaced AS ("
    + " UNION ALL ".join(
        f"""SELECT response_id, wave, total_comp, {i} AS distance, '{name}' AS peers, count(*) OVER g AS responses,
       list_sort(list(total_comp) OVER g)[CAST(ceil(count(*) OVER g / 2) AS BIGINT)] AS median,
       (rank() OVER (PARTITION BY {by} ORDER BY total_comp) - 1 + count(*) OVER (PARTITION BY {by}, total_comp) / 2) / count(*) OVER g AS position
FROM once WINDOW g AS (PARTITION BY {by})"""
        for i, (name, by) in enumerate(_GROUPS.items())
    )
    + ")",
    """SELECT response_id, wave, total_comp, peers, responses, median, position FROM placed WHERE responses >= 30 OR peers = 'wave'
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY distance) = 1""",
)

_VALUES = [c.strip() for c in CLEAN_COLUMNS.split(",") if c.strip() not in ("wave", "response_id")]
PUBLISH_REFRESH_CHANGES_SQL = q_with(
    f"{LATEST_CLEAN},\nrefreshed AS ({REFERENCE_SQL['refresh_with_late_uploads']})",
    "SELECT * FROM (SELECT coalesce(a.wave, b.wave) AS wave, coalesce(a.response_id, b.response_id) AS response_id, "
    "CASE WHEN b.wave IS NULL THEN 'added' WHEN a.wave IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    "CASE WHEN a.wave IS NULL OR b.wave IS NULL THEN [] ELSE list_filter(["
    + ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(_VALUES))
    + "], lambda x: x IS NOT NULL) END AS changed, "
    + ", ".join(f"a.{c}" for c in _VALUES)
    + " FROM refreshed a FULL JOIN latest_clean b ON a.wave = b.wave AND a.response_id = b.response_id) WHERE change <> 'changed' OR len(changed) > 0",
)
