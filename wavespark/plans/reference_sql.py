"""Reference SQL (DuckDB dialect) stating what the survey jobs return.

Each constant is a self-contained query over the raw tables, registered as
views under their own names (survey_2018, survey_2019, survey_2020,
recode_rules). Tests run them in DuckDB and compare with the Spark jobs.
They restate the rules independently of the Spark code: plain SQL, row by row.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _dec(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_RE}') AND isfinite({v}) THEN {v} END)"


def _int(d: str) -> str:
    return f"TRY_CAST(trunc({d}) AS INTEGER)"


def _day(raw: str) -> str:
    t = f"replace(substr({raw}, 1, 10), '/', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN CAST(TRY_STRPTIME({t}, '%d.%m.%Y') AS DATE) END)"


def _event(raw: str, sep: str) -> str:
    s = "\\." if sep == "." else sep
    pat = f"[0-9]{{2}}{s}[0-9]{{2}}{s}[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    return f"(CASE WHEN regexp_full_match({raw}, '{pat}') THEN TRY_STRPTIME({raw}, '%d{sep}%m{sep}%Y %H:%M:%S') END)"


_COMMON = "response_id, {wave}::INTEGER AS wave, received_at, submitted_raw, " + _nn("age") + " AS age, gender, city, position, experience_raw, level, work_language, company_size, company_type, " + _nn("salary") + " AS salary, " + _nn("salary_prev") + " AS salary_prev"

HARMONIZED = f"""harmonized AS (
  SELECT {_COMMON.format(wave=2018)}, {_nn('salary')} AS total_comp, NULL::DOUBLE AS total_comp_prev,
         NULL::VARCHAR AS vacation_raw, NULL::VARCHAR AS tech
  FROM survey_2018
  UNION ALL
  SELECT {_COMMON.format(wave=2019)},
         {_nn('salary')} + coalesce({_nn('bonus')}, 0) + coalesce({_nn('stocks')}, 0),
         {_nn('salary_prev')} + coalesce({_nn('bonus_prev')}, 0) + coalesce({_nn('stocks_prev')}, 0),
         vacation_raw, tech
  FROM survey_2019
  UNION ALL
  SELECT {_COMMON.format(wave=2020)},
         {_nn('salary')} + coalesce({_dec('extras_raw')}, 0),
         {_nn('salary_prev')} + coalesce({_dec('extras_prev_raw')}, 0),
         vacation_raw, tech
  FROM survey_2020
)"""

HARMONIZED_COLUMNS = (
    "response_id, wave, received_at, submitted_raw, age, gender, city, position, experience_raw, level, "
    "work_language, company_size, company_type, salary, salary_prev, total_comp, total_comp_prev, vacation_raw, tech"
)

CLEAN_COLUMNS = (
    "response_id, wave, received_at, submitted_on, age, is_male, city, position, experience, level, work_language, "
    "company_size, company_type, salary, salary_prev, total_comp, total_comp_prev, vacation_days, tech, tech_canonical"
)


def _whole_rules(name: str, field: str) -> str:
    return f"""{name} AS (
  SELECT pattern, replacement FROM recode_rules WHERE field = '{field}' AND mode = 'whole'
  QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY seq, rule_id) = 1
)"""


def _cleaned_all(src: str, name: str = "cleaned_all") -> str:
    age = _int("h.age")
    return f"""{name} AS (
  SELECT h.response_id, h.wave, h.received_at, {_day('h.submitted_raw')} AS submitted_on,
         CASE WHEN {age} IS NULL OR {age} = 0 THEN 31 ELSE {age} END AS age,
         CASE WHEN trim(h.gender) = 'Male' THEN true WHEN trim(h.gender) = 'Female' THEN false END AS is_male,
         h.city, h.position, {_int(_dec('h.experience_raw'))} AS experience, h.level, h.work_language,
         coalesce(sr.replacement, h.company_size) AS company_size, h.company_type, h.salary, h.salary_prev,
         h.total_comp, h.total_comp_prev, {_int(_dec('h.vacation_raw'))} AS vacation_days, h.tech, h.tech AS tech_canonical,
         h.vacation_raw
  FROM {src} h LEFT JOIN size_rules sr ON h.company_size = sr.pattern
)"""


KEEP = (
    "is_male IS NOT NULL AND salary IS NOT NULL AND salary <= 500000 AND total_comp IS NOT NULL "
    "AND total_comp <= 500000 AND experience IS NOT NULL AND experience <= 50"
)

TYPES = "'Bank', 'Bodyshop / Outsource', 'Consulting / Agency', 'Product', 'Startup', 'University'"
LEVELS = "'Senior', 'Middle', 'Junior', 'Principal', 'Head', 'Lead'"

BASE = ",\n".join(
    [
        HARMONIZED,
        _whole_rules("size_rules", "company_size"),
        _whole_rules("type_rules", "company_type"),
        _cleaned_all("harmonized"),
        f"cleaned AS (SELECT {CLEAN_COLUMNS}, vacation_raw FROM cleaned_all WHERE {KEEP})",
        f"""model_rows AS (
  SELECT c.response_id, c.wave, c.received_at, c.submitted_on, c.age, c.is_male, c.city, c.position, c.experience,
         c.level, c.work_language, c.company_size, coalesce(tr.replacement, c.company_type) AS company_type, c.salary,
         c.salary_prev, c.total_comp, c.total_comp_prev, c.vacation_days, c.tech, c.tech_canonical
  FROM cleaned c LEFT JOIN type_rules tr ON c.company_type = tr.pattern
  WHERE coalesce(tr.replacement, c.company_type) IN ({TYPES}) AND c.level IN ({LEVELS})
)""",
        """model AS (
  SELECT response_id, wave, received_at, submitted_on, age, is_male, coalesce(city, 'None') AS city,
         coalesce(position, 'None') AS position, experience, level, coalesce(work_language, 'None') AS work_language,
         coalesce(company_size, 'None') AS company_size, company_type, salary, salary_prev, total_comp, total_comp_prev,
         vacation_days, coalesce(tech, 'None') AS tech, coalesce(tech_canonical, 'None') AS tech_canonical,
         CASE WHEN is_male THEN 1.0 ELSE 0.0 END AS gender,
         CASE WHEN total_comp >= 70000 THEN 1.0 ELSE 0.0 END AS sal_high
  FROM model_rows
)""",
        """split AS (
  SELECT m.*, CAST(CAST(('0x' || substr(md5('1:' || CAST(response_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM model m
)""",
        f"""latest AS (
  SELECT {HARMONIZED_COLUMNS} FROM harmonized
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
)""",
    ]
)


def q(body: str) -> str:
    return f"WITH {BASE}\n{body}"


def q_with(ctes: str, body: str) -> str:
    return f"WITH {BASE},\n{ctes}\n{body}"


_TEXT_COLUMNS = {"city", "position", "level", "work_language", "company_size", "company_type", "tech", "tech_canonical"}
# A CSV round trip reads an empty string back as NULL.
_EMPTY_AS_NULL = ", ".join(
    f"nullif({c}, '') AS {c}" if c in _TEXT_COLUMNS else c for c in (x.strip() for x in CLEAN_COLUMNS.split(","))
)


def _regex_chain(field: str, values_cte: str, col: str) -> str:
    """Recursive application of the ordered regex rules of `field` to each distinct value."""
    return f"""rules_seq AS (
  SELECT row_number() OVER (ORDER BY seq, rule_id) AS i, pattern, replacement
  FROM recode_rules WHERE field = '{field}' AND mode = 'regex'
),
applied AS (
  WITH RECURSIVE steps(src, v, i) AS (
    SELECT {col}, {col}, 0 FROM {values_cte}
    UNION ALL
    SELECT s.src, regexp_replace(s.v, r.pattern, r.replacement, 'g'), s.i + 1
    FROM steps s JOIN rules_seq r ON r.i = s.i + 1
  )
  SELECT src, v FROM steps QUALIFY row_number() OVER (PARTITION BY src ORDER BY i DESC) = 1
)"""


def _size_regex_chain() -> str:
    return f"""rules_seq AS (
  SELECT row_number() OVER (ORDER BY seq, rule_id) AS i, pattern, replacement
  FROM recode_rules WHERE field = 'company_size'
),
applied AS (
  WITH RECURSIVE steps(src, v, i) AS (
    SELECT company_size, company_size, 0 FROM sizes
    UNION ALL
    SELECT s.src, regexp_replace(s.v, r.pattern, r.replacement, 'g'), s.i + 1
    FROM steps s JOIN rules_seq r ON r.i = s.i + 1
  )
  SELECT src, v FROM steps QUALIFY row_number() OVER (PARTITION BY src ORDER BY i DESC) = 1
)"""


_H_COLS = [c.strip() for c in HARMONIZED_COLUMNS.split(",")]
_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM harmonized"
    for i, c in enumerate(_H_COLS)
)
_NULL_PROFILE_BY_WAVE = " UNION ALL ".join(
    f"SELECT wave, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM harmonized GROUP BY wave"
    for c in _H_COLS if c != "wave"
)
_DOUBLES = {
    "survey_2018": ["age", "salary", "salary_prev"],
    "survey_2019": ["age", "salary", "salary_prev", "bonus", "stocks", "bonus_prev", "stocks_prev"],
    "survey_2020": ["age", "salary", "salary_prev"],
}
_NAN_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE isnan({c})) AS nan_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows FROM {t}"
    for t, cols in _DOUBLES.items() for c in cols
)
_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count FROM cleaned GROUP BY 2"
    for c in ["is_male", "level", "company_size", "company_type", "work_language", "tech"]
)
_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"
    for c in ["salary", "total_comp", "total_comp_prev", "experience", "age", "vacation_days"]
)
_FILL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS filled, count(*) AS rows FROM model_rows"
    for c in ["city", "position", "work_language", "company_size", "tech", "tech_canonical"]
)


def _fill_report(cols: list[str], how: str) -> str:
    agg = "avg" if how == "mean" else "quantile_disc"
    extra = "" if how == "mean" else ", 0.5"
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT {agg}(CAST({c} AS DOUBLE){extra}) FROM split WHERE bucket < 80) AS fill_value, "
        f"(SELECT count(*) FROM split WHERE {c} IS NULL) AS n_filled"
        for c in cols
    )


_STRING_INDEX = """SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS idx, count
FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM split WHERE bucket < 80 GROUP BY 2"
    for c in ["level", "company_size", "company_type"]
) + ")"

REFERENCE_SQL: dict[str, str] = {
    "harmonize_waves": q(f"SELECT {HARMONIZED_COLUMNS} FROM harmonized"),
    "incremental_wave_append": q(f"SELECT {HARMONIZED_COLUMNS} FROM harmonized"),
    "union_waves": """SELECT response_id, received_at, submitted_raw, age, gender, city, position, experience_raw, level,
       work_language, company_size, company_type, salary, salary_prev, bonus, stocks, bonus_prev, stocks_prev,
       extras_raw, extras_prev_raw, vacation_raw, tech, wave
FROM (SELECT *, 2018::INTEGER AS wave FROM survey_2018
      UNION ALL BY NAME SELECT *, 2019::INTEGER AS wave FROM survey_2019
      UNION ALL BY NAME SELECT *, 2020::INTEGER AS wave FROM survey_2020)""",
    "drop_outliers": q(
        f"SELECT {HARMONIZED_COLUMNS} FROM harmonized WHERE salary IS NOT NULL AND total_comp IS NOT NULL "
        "AND salary <= 500000 AND total_comp <= 500000"
    ),
    "list_outliers": q(
        f"""SELECT response_id, wave, received_at, 'salary' AS rule, salary AS value FROM harmonized WHERE salary >= 500000
UNION ALL SELECT response_id, wave, received_at, 'total_comp', total_comp FROM harmonized WHERE total_comp >= 500000
UNION ALL SELECT response_id, wave, received_at, 'experience', CAST({_int(_dec('experience_raw'))} AS DOUBLE)
FROM harmonized WHERE {_int(_dec('experience_raw'))} >= 50"""
    ),
    "preview_rows": q(f"SELECT {HARMONIZED_COLUMNS} FROM harmonized ORDER BY response_id, received_at LIMIT 20"),
    "clean_responses": q(f"SELECT {CLEAN_COLUMNS} FROM cleaned"),
    "survey_batch_refresh": q(f"SELECT {CLEAN_COLUMNS} FROM cleaned"),
    "export_cleaned_csv": q(f"SELECT {_EMPTY_AS_NULL} FROM cleaned"),
    "latest_response_versions": q(
        f"""SELECT l.*, v.versions FROM latest l
JOIN (SELECT response_id, count(DISTINCT received_at) AS versions FROM harmonized GROUP BY 1) v USING (response_id)"""
    ),
    "clean_latest_responses": "WITH " + BASE + ",\n" + _cleaned_all("latest", "latest_all") + f"\nSELECT {CLEAN_COLUMNS} FROM latest_all WHERE {KEEP}",
    "prepare_model_table": q("SELECT * FROM model"),
    "responses_by_level": q("SELECT level, count(*) AS responses, avg(total_comp) AS mean_total_comp FROM model GROUP BY level"),
    "high_pay_label": q(
        "SELECT wave, level, count(*) AS rows, count(*) FILTER (WHERE sal_high = 1.0) AS high, "
        "count(*) FILTER (WHERE sal_high = 1.0) / count(*) AS high_share FROM model GROUP BY wave, level"
    ),
    "coerce_numeric": """SELECT 'extras_raw' AS column_name, extras_raw AS raw_value, """ + _dec("extras_raw") + """ AS value, count(*) AS rows
FROM survey_2020 GROUP BY extras_raw
UNION ALL
SELECT 'extras_prev_raw', extras_prev_raw, """ + _dec("extras_prev_raw") + """, count(*) FROM survey_2020 GROUP BY extras_prev_raw""",
    "cast_columns": q(
        f"""SELECT 'experience_raw' AS column_name, experience_raw AS raw_value, {_int(_dec('experience_raw'))} AS value, count(*) AS rows
FROM harmonized GROUP BY experience_raw
UNION ALL
SELECT 'vacation_raw', vacation_raw, {_int(_dec('vacation_raw'))}, count(*) FROM harmonized WHERE wave <> 2018 GROUP BY vacation_raw"""
    ),
    "parse_submission_date": q(
        f"SELECT wave, submitted_raw, {_day('submitted_raw')} AS submitted_on, count(*) AS rows FROM harmonized GROUP BY wave, submitted_raw"
    ),
    "encode_gender": q(
        """SELECT gender, CASE WHEN trim(gender) = 'Male' THEN true WHEN trim(gender) = 'Female' THEN false END AS is_male,
       trim(gender) IN ('Male', 'Female') IS TRUE AS kept, count(*) AS rows
FROM harmonized GROUP BY gender"""
    ),
    "company_size_recode": "WITH " + BASE + ",\nsizes AS (SELECT company_size, count(*) AS rows FROM harmonized GROUP BY 1),\n"
    + _size_regex_chain()
    + """
SELECT s.company_size, coalesce(sr.replacement, s.company_size) AS whole_result, a.v AS regex_result, s.rows
FROM sizes s LEFT JOIN size_rules sr ON s.company_size = sr.pattern
LEFT JOIN applied a ON a.src IS NOT DISTINCT FROM s.company_size""",
    "company_type_recode": q(
        f"""SELECT t.company_type, coalesce(tr.replacement, t.company_type) AS recoded,
       coalesce(coalesce(tr.replacement, t.company_type) IN ({TYPES}), false) AS allowed, t.rows
FROM (SELECT company_type, count(*) AS rows FROM harmonized GROUP BY 1) t LEFT JOIN type_rules tr ON t.company_type = tr.pattern"""
    ),
    "keep_categories": q(
        f"""SELECT 'company_type' AS list, v AS value, coalesce(v IN ({TYPES}), false) AS allowed, count(*) AS rows
FROM (SELECT coalesce(tr.replacement, c.company_type) AS v FROM cleaned c LEFT JOIN type_rules tr ON c.company_type = tr.pattern) GROUP BY v
UNION ALL
SELECT 'level', level, coalesce(level IN ({LEVELS}), false), count(*) FROM cleaned GROUP BY level"""
    ),
    "replace_zero_age": q(
        " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zeros, {str(c == 'age').lower()} AS intended FROM harmonized"
            for c in ["age", "salary", "salary_prev", "total_comp", "total_comp_prev"]
        )
    ),
    "fill_categorical": q(_FILL),
    "validate_wave_rows": q(
        f"""SELECT response_id, wave, received_at, reasons, len(list_filter(reasons, lambda x: x <> 'bad_date')) > 0 AS rejected
FROM (SELECT response_id, wave, received_at, list_filter([
    CASE WHEN {_day('submitted_raw')} IS NULL THEN 'bad_date' END,
    CASE WHEN {_int(_dec('experience_raw'))} IS NULL OR {_int(_dec('experience_raw'))} > 50 THEN 'bad_experience' END,
    CASE WHEN trim(gender) IN ('Male', 'Female') IS NOT TRUE THEN 'bad_gender' END,
    CASE WHEN salary IS NULL THEN 'no_salary' END,
    CASE WHEN salary > 500000 THEN 'salary_cap' END,
    CASE WHEN total_comp IS NULL OR total_comp > 500000 THEN 'total_cap' END], lambda x: x IS NOT NULL) AS reasons
  FROM harmonized)
WHERE len(reasons) > 0"""
    ),
    "late_arrival_report": q(
        f"""SELECT wave, count(*) AS versions, count(*) FILTER (WHERE ev IS NULL) AS unparsed,
       count(*) FILTER (WHERE received_at > ev + INTERVAL 1 DAY) AS late_1d,
       count(*) FILTER (WHERE received_at > ev + INTERVAL 7 DAY) AS late_7d,
       count(*) FILTER (WHERE received_at > ev + INTERVAL 30 DAY) AS late_30d
FROM (SELECT DISTINCT wave, response_id, received_at,
             CASE WHEN wave = 2019 THEN {_event('submitted_raw', '.')} ELSE {_event('submitted_raw', '/')} END AS ev
      FROM harmonized)
GROUP BY wave"""
    ),
    "duplicate_submission_report": q(
        """SELECT wave, sum(r)::BIGINT AS rows, sum(v)::BIGINT AS versions, (sum(r) - sum(v))::BIGINT AS exact_repeats,
       count(*) AS responses, count(*) FILTER (WHERE v >= 2) AS edited_responses, max(v) AS max_versions
FROM (SELECT wave, response_id, count(*) AS r, count(DISTINCT received_at) AS v FROM harmonized GROUP BY 1, 2)
GROUP BY wave"""
    ),
    "responses_per_day": q(f"SELECT wave, {_day('submitted_raw')} AS submitted_on, count(*) AS responses FROM latest GROUP BY 1, 2"),
    "null_profile": q(_NULL_PROFILE),
    "null_profile_by_wave": q(_NULL_PROFILE_BY_WAVE),
    "nan_profile": _NAN_PROFILE,
    "value_counts": q(_VALUE_COUNTS),
    "value_counts_where": q(
        f"""SELECT 'young_age' AS report, CAST({_int('age')} AS VARCHAR) AS value, count(*) AS count
FROM harmonized WHERE {_int('age')} < 18 GROUP BY 2
UNION ALL
SELECT 'python_like', tech, count(*) FROM harmonized WHERE contains(tech, 'Py') OR contains(tech, 'py') GROUP BY tech"""
    ),
    "describe_numeric": q(_DESCRIBE),
    "median_total_pay": q("SELECT count(*) AS n, quantile_disc(total_comp, 0.5) AS median_total_comp FROM model"),
    "experience_pay_curve": q(
        "SELECT experience, count(*) AS responses, avg(total_comp) AS mean_total_comp, "
        "quantile_disc(total_comp, 0.5) AS median_total_comp FROM cleaned GROUP BY experience"
    ),
    "pay_growth_by_wave": q(
        """SELECT wave, count(*) AS n, quantile_disc(g, 0.5) AS median_growth, avg(g) AS mean_growth
FROM (SELECT wave, total_comp / total_comp_prev - 1 AS g FROM cleaned WHERE total_comp_prev > 0) GROUP BY wave"""
    ),
    "city_pay_ranking": q(
        """SELECT CAST(row_number() OVER (ORDER BY median_total_comp DESC, city) AS INTEGER) AS rank, city, responses, median_total_comp
FROM (SELECT lower(nfc_normalize(trim(city))) AS city, count(*) AS responses, quantile_disc(total_comp, 0.5) AS median_total_comp
      FROM cleaned WHERE city IS NOT NULL GROUP BY 1 HAVING count(*) >= 30)
ORDER BY median_total_comp DESC, city LIMIT 10"""
    ),
    "vacation_days_profile": q(
        """SELECT wave, count(*) AS rows, count(*) FILTER (WHERE vacation_raw IS NULL) AS missing,
       count(*) FILTER (WHERE vacation_raw IS NOT NULL AND vacation_days IS NULL) AS unreadable,
       avg(vacation_days) AS mean_days, quantile_disc(vacation_days, 0.5) AS median_days,
       count(*) FILTER (WHERE vacation_days > 60) AS over_60
FROM cleaned WHERE wave IN (2019, 2020) GROUP BY wave"""
    ),
    "pay_histogram": q(
        """SELECT wave, band_start, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY wave) AS share
FROM (SELECT wave, CAST(floor(total_comp / 10000) * 10000 AS BIGINT) AS band_start FROM cleaned) GROUP BY wave, band_start"""
    ),
    "tech_synonyms_exact": """WITH t AS (SELECT tech, count(*) AS rows FROM (SELECT tech FROM survey_2019 UNION ALL SELECT tech FROM survey_2020) GROUP BY tech),
r AS (SELECT pattern, replacement FROM recode_rules WHERE field = 'tech' AND mode = 'whole')
SELECT t.tech, coalesce(r.replacement, t.tech) AS tech_canonical, t.rows FROM t LEFT JOIN r ON t.tech = r.pattern""",
    "tech_synonyms_regex": "WITH t AS (SELECT tech, count(*) AS rows FROM (SELECT tech FROM survey_2019 UNION ALL SELECT tech FROM survey_2020) GROUP BY tech),\n"
    + _regex_chain("tech", "t", "tech")
    + "\nSELECT t.tech, a.v AS tech_canonical, t.rows FROM t LEFT JOIN applied a ON a.src IS NOT DISTINCT FROM t.tech",
    "tech_contains_filter": """SELECT f.fragment, t.tech, t.rows
FROM (SELECT tech, count(*) AS rows FROM (SELECT tech FROM survey_2019 UNION ALL SELECT tech FROM survey_2020) WHERE tech IS NOT NULL GROUP BY tech) t
JOIN (VALUES ('Py'), ('py'), ('script'), ('Script')) f(fragment) ON contains(t.tech, f.fragment)""",
    "tech_popularity_by_wave": "WITH " + BASE + ",\nlt AS (SELECT wave, tech FROM latest WHERE wave IN (2019, 2020) AND tech IS NOT NULL),\n"
    + "vals AS (SELECT DISTINCT tech FROM lt),\n"
    + _regex_chain("tech", "vals", "tech")
    + """,
wr AS (SELECT pattern, replacement FROM recode_rules WHERE field = 'tech' AND mode = 'whole'),
canon AS (SELECT lt.wave, coalesce(wr.replacement, a.v) AS tech_canonical FROM lt JOIN applied a ON a.src = lt.tech LEFT JOIN wr ON a.v = wr.pattern)
SELECT wave, tech_canonical, count(*) AS responses, count(*) / sum(count(*)) OVER (PARTITION BY wave) AS share,
       CAST(row_number() OVER (PARTITION BY wave ORDER BY count(*) DESC, tech_canonical) AS INTEGER) AS rank
FROM canon GROUP BY wave, tech_canonical""",
    "pay_gap_by_level": q(
        """SELECT level, male_n, female_n, male_mean, female_mean, female_n / (male_n + female_n) AS female_share,
       1 - female_mean / male_mean AS gap
FROM (SELECT level, count(*) FILTER (WHERE is_male) AS male_n, count(*) FILTER (WHERE NOT is_male) AS female_n,
             avg(total_comp) FILTER (WHERE is_male) AS male_mean, avg(total_comp) FILTER (WHERE NOT is_male) AS female_mean
      FROM model GROUP BY level)"""
    ),
    "train_test_split": q(
        "SELECT DISTINCT response_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM split"
    ),
    "impute_mean": q(_fill_report(["total_comp", "age", "experience", "vacation_days", "total_comp_prev"], "mean")),
    "impute_median": q(_fill_report(["age", "experience", "vacation_days", "total_comp_prev"], "median")),
    "string_index": q(_STRING_INDEX),
    "one_hot": q(
        f"""SELECT column_name, value,
       CAST(list_transform(range(CAST(k - 1 AS BIGINT)), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS vec
FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS k FROM ({_STRING_INDEX}))"""
    ),
    "roc_auc": q_with(
        """scored AS (SELECT salary_prev AS s, sal_high AS y FROM model WHERE salary_prev IS NOT NULL),
ranked AS (SELECT y, (2 * rank() OVER (ORDER BY s) + count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM scored),
totals AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n,
                  sum(r) FILTER (WHERE y = 1) AS rank_sum FROM ranked)""",
        """SELECT p AS n_pos, n AS n_neg, CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM totals""",
    ),
    "linear_summary": q(
        """SELECT count(*) AS n, regr_slope(total_comp, experience) AS slope, regr_intercept(total_comp, experience) AS intercept,
       sqrt(greatest(var_pop(total_comp) * (1 - regr_r2(total_comp, experience)), 0)) AS rmse, regr_r2(total_comp, experience) AS r2
FROM model"""
    ),
    "regression_metrics": q(
        """SELECT count(*) AS n, 1 - sum((total_comp - total_comp_prev) ^ 2) / (var_pop(total_comp) * count(*)) AS r2,
       sqrt(sum((total_comp - total_comp_prev) ^ 2) / count(*)) AS rmse, avg(abs(total_comp - total_comp_prev)) AS mae
FROM model WHERE total_comp_prev IS NOT NULL"""
    ),
}


def _feature_sql(numeric: list[str], fill: str, fill_columns: list[str]) -> str:
    """Feature vectors (one-hot of level, size, type, then the numeric tail) for indexed rows."""
    agg = "avg({c})" if fill == "mean" else "quantile_disc({c}, 0.5)"
    fills = ", ".join(agg.format(c=f"CAST({c} AS DOUBLE)") + f" AS f_{c}" for c in fill_columns)
    tail = ", ".join(
        f"coalesce(CAST(s.{c} AS DOUBLE), f.f_{c})" if c in fill_columns else f"CAST(s.{c} AS DOUBLE)" for c in numeric
    )
    return f"""idx AS ({_STRING_INDEX}),
kk AS (SELECT column_name, count(*) AS k FROM idx GROUP BY column_name),
oh AS (
  SELECT i.column_name, i.value,
         CAST(list_transform(range(CAST(kk.k - 1 AS BIGINT)), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS vec
  FROM idx i JOIN kk USING (column_name)
),
fills AS (SELECT {fills} FROM split WHERE bucket < 80),
feat AS (
  SELECT s.response_id, s.received_at, CASE WHEN s.bucket < 80 THEN 'train' ELSE 'test' END AS split,
         list_concat(list_concat(list_concat(l.vec, cs.vec), ct.vec), CAST([{tail}] AS DOUBLE[])) AS features
  FROM split s
  JOIN oh l ON l.column_name = 'level' AND l.value = s.level
  JOIN oh cs ON cs.column_name = 'company_size' AND cs.value = s.company_size
  JOIN oh ct ON ct.column_name = 'company_type' AND ct.value = s.company_type
  CROSS JOIN fills f
),
pos AS (SELECT split, unnest(range(len(features))) AS i, unnest(features) AS v FROM feat),
sd AS (SELECT i, stddev_samp(v) AS s FROM pos WHERE split = 'train' GROUP BY i),
sdl AS (SELECT list(s ORDER BY i) AS sds FROM sd),
scaled AS (
  SELECT response_id, received_at, split, features,
         list_transform(range(len(features)),
                        lambda j: CASE WHEN sds[j + 1] IS NULL OR sds[j + 1] = 0 THEN 0.0 ELSE features[j + 1] / sds[j + 1] END)
           AS scaled_features
  FROM feat CROSS JOIN sdl
)"""


_PAY_FEATURES = _feature_sql(["gender", "age", "experience"], "median", ["age", "experience"])
_GENDER_FEATURES = _feature_sql(["age", "experience", "total_comp"], "mean", ["age", "experience", "total_comp"])

REFERENCE_SQL["assemble_features"] = q_with(_PAY_FEATURES, "SELECT response_id, received_at, split, features FROM scaled")
REFERENCE_SQL["standard_scale"] = q_with(_PAY_FEATURES, "SELECT response_id, received_at, split, scaled_features FROM scaled")
REFERENCE_SQL["gender_features"] = q_with(
    _GENDER_FEATURES, "SELECT response_id, received_at, split, features, scaled_features FROM scaled"
)


# ---------------------------------------------------------------- uploaded files

_UPLOAD_FIELDS = [
    "response_id", "submitted_raw", "age", "gender", "city", "position", "experience_raw", "level", "work_language",
    "company_size", "company_type", "salary", "extras_raw", "salary_prev", "extras_prev_raw", "vacation_raw", "tech",
]
_UNQUOTE = (
    "lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(x[2:-2], '\"\"', '\"') WHEN x = '' THEN NULL ELSE x END"
)
_FIELD_RE = '(?:^|,)("(?:[^"]|"")*"|[^,]*)'

UPLOAD_CTES = f"""lines AS (
  SELECT upload_id, file_name, uploaded_at, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS text
  FROM upload_lines
),
hdr AS (SELECT upload_id, text AS header FROM lines WHERE line_no = 1),
body AS (
  SELECT l.* FROM lines l LEFT JOIN hdr h USING (upload_id)
  WHERE l.line_no > 1 AND l.text <> '' AND (h.header IS NULL OR l.text <> h.header)
),
tok AS (
  SELECT *, list_transform(regexp_extract_all(text, '{_FIELD_RE}', 1), {_UNQUOTE}) AS fields,
         (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS odd
  FROM body
),
good AS (
  SELECT * FROM tok
  WHERE NOT odd AND len(fields) = 17 AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
),
parsed AS (
  SELECT upload_id, file_name, uploaded_at, line_no, """ + ", ".join(
    f"TRY_CAST(fields[{i + 1}] AS BIGINT) AS {c}" if c == "response_id"
    else f"{_dec(f'fields[{i + 1}]')} AS {c}" if c in ("age", "salary", "salary_prev")
    else f"fields[{i + 1}] AS {c}"
    for i, c in enumerate(_UPLOAD_FIELDS)
) + """
  FROM good
)"""

_ANSWERS = ("submitted_raw, age, gender, city, position, experience_raw, level, work_language, company_size, company_type, "
            "salary, salary_prev, extras_raw, extras_prev_raw, vacation_raw, tech")

_MERGED = f"""merged AS (
  SELECT response_id, version_at, source, {_ANSWERS} FROM (
    SELECT response_id, received_at AS version_at, 'survey' AS source, {_ANSWERS}, 0 AS src,
           NULL::BIGINT AS upload_id, NULL::INTEGER AS line_no FROM survey_2020
    UNION ALL
    SELECT response_id, uploaded_at, 'upload', {_ANSWERS}, 1, upload_id, line_no FROM parsed
  )
  QUALIFY row_number() OVER (PARTITION BY response_id
                             ORDER BY version_at DESC, src DESC, upload_id DESC NULLS LAST, line_no DESC NULLS LAST) = 1
)"""

REFERENCE_SQL["ingest_upload_files"] = f"WITH {UPLOAD_CTES}\nSELECT * FROM parsed"
REFERENCE_SQL["merge_uploads_into_wave"] = f"WITH {UPLOAD_CTES},\n{_MERGED}\nSELECT * FROM merged"
REFERENCE_SQL["csv_infer_schema"] = f"""WITH {UPLOAD_CTES},
header AS (
  SELECT upload_id, unnest(range(1, len(h) + 1)) AS position, unnest(h) AS column_name
  FROM (SELECT upload_id, list_transform(regexp_extract_all(text, '{_FIELD_RE}', 1), {_UNQUOTE}) AS h FROM lines WHERE line_no = 1)
),
cells AS (SELECT upload_id, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS v FROM good),
stats AS (
  SELECT upload_id, position,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_bigint,
         bool_and(regexp_full_match(v, '{DECIMAL_RE}')) AS is_double
  FROM cells WHERE v IS NOT NULL GROUP BY upload_id, position
)
SELECT h.upload_id, CAST(h.position AS INTEGER) AS position, h.column_name,
       CASE WHEN s.is_int THEN 'int' WHEN s.is_bigint THEN 'bigint' WHEN s.is_double THEN 'double' ELSE 'string' END AS inferred_type
FROM header h LEFT JOIN stats s USING (upload_id, position)"""


# ---------------------------------------------------------------- further reports

REFERENCE_SQL["pay_by_work_language"] = q(
    """SELECT wave, work_language, count(*) AS responses, avg(total_comp) AS mean_total_comp,
       quantile_disc(total_comp, 0.5) AS median_total_comp
FROM cleaned GROUP BY wave, work_language"""
)
REFERENCE_SQL["level_changes"] = q(
    """SELECT wave, count(*) AS edited_responses, count(*) FILTER (WHERE first_level IS DISTINCT FROM last_level) AS level_changed
FROM (SELECT wave, response_id, count(DISTINCT received_at) AS v,
             arg_min_null(level, received_at) AS first_level, arg_max_null(level, received_at) AS last_level
      FROM harmonized GROUP BY wave, response_id)
WHERE v >= 2 GROUP BY wave"""
)
REFERENCE_SQL["category_drift"] = q(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, {c} AS value, list_sort(list(wave)) AS waves, sum(n)::BIGINT AS rows
FROM (SELECT wave, {c}, count(*) AS n FROM harmonized WHERE {c} IS NOT NULL GROUP BY wave, {c})
GROUP BY {c} HAVING count(*) < 3"""
        for c in ["level", "company_size", "company_type", "work_language", "gender"]
    )
)


# ---------------------------------------------------------------- responses counted once, and their history

LATEST_CLEAN = _cleaned_all("latest", "latest_all") + f",\nlatest_clean AS (SELECT {CLEAN_COLUMNS} FROM latest_all WHERE {KEEP})"

REFERENCE_SQL["pay_by_company_size"] = q(
    "SELECT wave, company_size, count(*) AS responses, avg(total_comp) AS mean_total_comp, "
    "quantile_disc(total_comp, 0.5) AS median_total_comp FROM cleaned GROUP BY wave, company_size"
)
REFERENCE_SQL["replace_sentinel"] = q(f"SELECT {HARMONIZED_COLUMNS} FROM (SELECT * REPLACE (CASE WHEN age = 0 THEN 31 ELSE age END AS age) FROM harmonized)")
REFERENCE_SQL["high_pay_by_quantile"] = q(
    "SELECT * REPLACE (CASE WHEN total_comp >= threshold THEN 1.0 ELSE 0.0 END AS sal_high) "
    "FROM model, (SELECT quantile_disc(total_comp, 0.5) AS threshold FROM model)"
)
REFERENCE_SQL["tech_pay_premium"] = q_with(
    LATEST_CLEAN + ",\nvals AS (SELECT DISTINCT tech FROM latest_clean),\n" + _regex_chain("tech", "vals", "tech"),
    """SELECT wave, tech_canonical, responses, median_total_comp, wave_median, median_total_comp / wave_median - 1 AS premium
FROM (SELECT l.wave, coalesce(r.replacement, a.v) AS tech_canonical, count(*) AS responses, quantile_disc(total_comp, 0.5) AS median_total_comp
      FROM latest_clean l JOIN applied a ON a.src = l.tech
      LEFT JOIN (SELECT pattern, replacement FROM recode_rules WHERE field = 'tech' AND mode = 'whole') r ON a.v = r.pattern
      WHERE l.wave IN (2019, 2020) GROUP BY 1, 2 HAVING count(*) >= 30)
JOIN (SELECT wave, quantile_disc(total_comp, 0.5) AS wave_median FROM latest_clean GROUP BY wave) USING (wave)""",
)
REFERENCE_SQL["adjusted_pay_gap"] = q_with(
    LATEST_CLEAN
    + f""",
once AS (SELECT l.* REPLACE (coalesce(t.replacement, l.company_type) AS company_type) FROM latest_clean l LEFT JOIN type_rules t ON l.company_type = t.pattern),
men AS (SELECT wave, level, company_type, experience, avg(total_comp) AS as_man FROM once WHERE is_male GROUP BY ALL)""",
    f"""SELECT wave, count(*) FILTER (WHERE NOT is_male) AS women, count(*) FILTER (WHERE NOT is_male AND as_man IS NOT NULL) AS women_compared,
       1 - avg(total_comp) FILTER (WHERE NOT is_male) / nullif(avg(total_comp) FILTER (WHERE is_male), 0) AS raw_gap,
       1 - avg(total_comp) FILTER (WHERE NOT is_male AND as_man IS NOT NULL) / nullif(avg(as_man) FILTER (WHERE NOT is_male), 0) AS adjusted_gap
FROM once LEFT JOIN men USING (wave, level, company_type, experience)
WHERE company_type IN ({TYPES}) AND level IN ({LEVELS}) GROUP BY wave""",
)
_ANSWER_COLUMNS = [c for c in _H_COLS if c not in ("response_id", "wave", "received_at")]
REFERENCE_SQL["response_history"] = q_with(
    "versions AS (SELECT DISTINCT * FROM harmonized)",
    "SELECT response_id, CAST(row_number() OVER w AS INTEGER) AS version_no, received_at AS valid_from, lead(received_at) OVER w AS valid_to, "
    "CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(_ANSWER_COLUMNS))
    + "], lambda x: x IS NOT NULL) END AS changed, wave, "
    + ", ".join(_ANSWER_COLUMNS)
    + " FROM versions WINDOW w AS (PARTITION BY response_id ORDER BY received_at)",
)
REFERENCE_SQL["publish_anonymous_responses"] = q_with(
    LATEST_CLEAN
    + """,
banded AS (SELECT wave, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, is_male, level, lower(nfc_normalize(trim(city))) AS city, total_comp FROM latest_clean),
blurred AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY wave, age_band, is_male, level, city) >= 5 THEN city END AS city) FROM banded)""",
    "SELECT * FROM blurred QUALIFY count(*) OVER (PARTITION BY wave, age_band, is_male, level, city) >= 5",
)
REFERENCE_SQL["refresh_with_late_uploads"] = f"""WITH {BASE},
{UPLOAD_CTES},
{_MERGED},
newest AS (
  SELECT {HARMONIZED_COLUMNS}, 'survey' AS source FROM latest WHERE wave < 2020
  UNION ALL
  SELECT {_COMMON.format(wave=2020).replace("received_at", "version_at")},
         {_nn('salary')} + coalesce({_dec('extras_raw')}, 0), {_nn('salary_prev')} + coalesce({_dec('extras_prev_raw')}, 0),
         vacation_raw, tech, source
  FROM merged
),
{_cleaned_all("newest", "newest_all")}
SELECT {CLEAN_COLUMNS}, source FROM newest_all JOIN (SELECT response_id, wave, source FROM newest) USING (response_id, wave) WHERE {KEEP}"""
