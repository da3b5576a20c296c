"""Batch jobs over the survey waves: harmonise, clean, audit and report.

Every job reads the raw tables of `root` and returns a DataFrame; none of
them collects table rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavespark.functions.parsing import (
    day_first_date,
    decimal_text,
    event_time_utc,
    gender_flag,
    text_to_int,
    truncate_int,
)
from wavespark.functions.recode import regex_recode, whole_value_recode
from wavespark.operators import clean as C
from wavespark.operators import profile as P
from wavespark.operators.dedup import latest_versions
from wavespark.operators.features import FILL_TEXT_COLUMNS, MODEL_COMPANY_TYPES, MODEL_LEVELS
from wavespark.operators.features import prepare_model_table as to_model_rows
from wavespark.operators.harmonize import union_waves as stack_raw_waves
from wavespark.operators.quantiles import approx_quantiles, rank_select
from wavespark.operators.running import at_rank, running_totals
from wavespark.operators.spelling import composed
from wavespark.operators.weights import rake
from wavespark.plans import inputs as I
from wavespark.sources.tables import read_table
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir

# ---------------------------------------------------------------- harmonise


def publish_table(spark: SparkSession, job: str, root: str, parts: dict[str, DataFrame]) -> VersionedTable:
    """Commit the job's output parts atomically under its stable output folder."""
    table = VersionedTable(spark, job_dir(spark, job, root))
    table.commit(parts)
    return table


def harmonize_waves(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the three waves on one schema, with total pay this year and last (published)."""
    h = I.harmonized(spark, root)
    return publish_table(spark, "harmonize_waves", root, {"table": h}).read(h.schema)


RAW_UNION_COLUMNS = [
    "response_id", "received_at", "submitted_raw", "age", "gender", "city", "position", "experience_raw",
    "level", "work_language", "company_size", "company_type", "salary", "salary_prev", "bonus", "stocks",
    "bonus_prev", "stocks_prev", "extras_raw", "extras_prev_raw", "vacation_raw", "tech", "wave",
]


def union_waves(spark: SparkSession, root: str) -> DataFrame:
    """Raw waves stacked by column name; a column a wave lacks is NULL. Values untouched."""
    return stack_raw_waves(I.waves(spark, root)).select(*RAW_UNION_COLUMNS)


def latest_response_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each response once, in its newest exported version, with its number of versions."""
    return latest_versions(I.harmonized(spark, root))


def drop_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised rows whose base and total pay are present and at most 500000."""
    return C.drop_outliers(I.harmonized(spark, root))


def list_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows at or above the limits, one row per broken limit."""
    return C.list_outliers(I.harmonized(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A stable first page: the first n rows by response_id, then received_at (a top-n, no full sort)."""
    return I.harmonized(spark, root).orderBy("response_id", "received_at").limit(n)


def wave_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each raw column's SQL type per wave (NULL where a wave lacks it) and how many waves have it."""
    types = {}
    order: list[str] = []
    for year in I.YEARS:
        schema = spark.read.parquet(f"{root.rstrip('/')}/survey_{year}.parquet").schema
        for f in schema.fields:
            if f.name not in types:
                types[f.name] = {}
                order.append(f.name)
            t = f.dataType.simpleString()
            types[f.name][year] = "timestamp" if t == "timestamp_ntz" else t
    rows = [
        (c, types[c].get(2018), types[c].get(2019), types[c].get(2020), len(types[c])) for c in order
    ]
    return spark.createDataFrame(
        rows, "column_name string, type_2018 string, type_2019 string, type_2020 string, waves int"
    )


# ---------------------------------------------------------------- parsing reports


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw bonus-and-stock texts of 2020 with their numeric reading and row counts."""
    s = read_table(spark, root, "survey_2020")
    cols = ["extras_raw", "extras_prev_raw"]
    counts = P.value_counts(s, cols, "rows").withColumnRenamed("value", "raw_value")
    return counts.select("column_name", "raw_value", decimal_text("raw_value").alias("value"), "rows")


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct experience and vacation texts with their whole-number reading and row counts."""
    h = I.harmonized(spark, root)
    pairs = F.array(
        F.struct(F.lit("experience_raw").alias("column_name"), F.col("experience_raw").alias("raw_value")),
        F.when(
            F.col("wave") != 2018,
            F.struct(F.lit("vacation_raw").alias("column_name"), F.col("vacation_raw").alias("raw_value")),
        ),
    )
    exploded = h.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("p.*")
    counts = exploded.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "raw_value", text_to_int("raw_value").alias("value"), "rows")


def parse_submission_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct submission texts per wave with the date they parse to."""
    h = I.harmonized(spark, root)
    counts = h.groupBy("wave", "submitted_raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("wave", "submitted_raw", day_first_date("submitted_raw").alias("submitted_on"), "rows")


def encode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct gender answers, their boolean encoding and whether the row is kept."""
    h = I.harmonized(spark, root)
    counts = h.groupBy("gender").agg(F.count(F.lit(1)).alias("rows"))
    flag = gender_flag("gender")
    return counts.select("gender", flag.alias("is_male"), flag.isNotNull().alias("kept"), "rows")


def company_size_recode(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company sizes under whole-value and under unanchored regex recoding."""
    h = I.harmonized(spark, root)
    size_rules = I.rules(spark, root, "company_size")
    counts = h.groupBy("company_size").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "company_size",
        whole_value_recode("company_size", size_rules).alias("whole_result"),
        regex_recode("company_size", size_rules).alias("regex_result"),
        "rows",
    )


def company_type_recode(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company types, their recoded value and whether the models keep them."""
    h = I.harmonized(spark, root)
    counts = h.groupBy("company_type").agg(F.count(F.lit(1)).alias("rows"))
    recoded = whole_value_recode("company_type", I.rules(spark, root, "company_type"))
    return counts.select(
        "company_type", recoded.alias("recoded"), F.coalesce(recoded.isin(MODEL_COMPANY_TYPES), F.lit(False)).alias("allowed"), "rows"
    )


def keep_categories(spark: SparkSession, root: str) -> DataFrame:
    """Rows per company type and level of the cleaned table, and whether each allow-list keeps them."""
    c = I.cleaned(spark, root).withColumn(
        "company_type", whole_value_recode("company_type", I.rules(spark, root, "company_type"))
    )
    counts = P.value_counts(c, ["company_type", "level"], "rows").withColumnRenamed("column_name", "list")
    allowed = (
        F.when(F.col("list") == "company_type", F.col("value").isin(MODEL_COMPANY_TYPES))
        .otherwise(F.col("value").isin(MODEL_LEVELS))
    )
    return counts.select("list", "value", F.coalesce(allowed, F.lit(False)).alias("allowed"), "rows")


def replace_zero_age(spark: SparkSession, root: str) -> DataFrame:
    """Zeros per numeric column that a blanket 0 -> 31 rewrite would touch; only age is meant."""
    h = I.harmonized(spark, root)
    cols = ["age", "salary", "salary_prev", "total_comp", "total_comp_prev"]
    wide = h.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("zeros"), F.lit(c == "age").alias("intended")) for c in cols])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def fill_categorical(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per text column of the model rows that become the text None."""
    m = I.model_table(spark, root, fill_text=False)
    p = P.null_profile(m, FILL_TEXT_COLUMNS)
    return p.select("column_name", F.col("null_count").alias("filled"), F.col("row_count").alias("rows"))


# ---------------------------------------------------------------- cleaned tables


def clean_responses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned responses: typed, recoded, filtered; repeats and versions kept (published)."""
    c = I.cleaned(spark, root)
    return publish_table(spark, "clean_responses", root, {"table": c}).read(c.schema)


def clean_latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned responses, each once in its newest version, dropped if that version fails (published)."""
    c = C.clean_newest(I.harmonized(spark, root), I.rules(spark, root, "company_size"))
    return publish_table(spark, "clean_latest_responses", root, {"table": c}).read(c.schema)


def validate_wave_rows(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised rows that break cleaning rules, with the rules' names.

    The rows go to a quarantine table, committed together with a count of rows per rule.
    """
    bad = C.validate_rows(I.harmonized(spark, root))
    path = job_dir(spark, "validate_wave_rows", root)
    table = VersionedTable(spark, path)
    rows_path = table.new_path("quarantine")
    bad.write.parquet(rows_path)
    written = spark.read.schema(bad.schema).parquet(rows_path)
    counts = written.select(F.explode("reasons").alias("reason"), "rejected").groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("rejected").alias("rejected_rows")
    )
    counts_path = table.new_path("reason_counts")
    counts.coalesce(1).write.parquet(counts_path)
    table.register_many({"quarantine": (rows_path, "parquet"), "reason_counts": (counts_path, "parquet")})
    return written


def prepare_model_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with merged company types, allow-lists, labels and filled text."""
    return I.model_table(spark, root)


def responses_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Model rows and mean total pay per seniority level."""
    m = I.model_table(spark, root)
    return m.groupBy("level").agg(F.count(F.lit(1)).alias("responses"), F.avg("total_comp").alias("mean_total_comp"))


def high_pay_label(spark: SparkSession, root: str) -> DataFrame:
    """High-pay labels per wave and level."""
    m = I.model_table(spark, root)
    out = m.groupBy("wave", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sal_high") == 1.0).alias("high")
    )
    return out.withColumn("high_share", F.col("high") / F.col("rows"))


# ---------------------------------------------------------------- versions and arrival


def _versions(h: DataFrame) -> DataFrame:
    """Distinct (response_id, received_at) versions; equal pairs are identical rows."""
    return h.dropDuplicates(["wave", "response_id", "received_at"])


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: versions, unparsable submission times, and versions later than 1, 7, 30 days."""
    v = _versions(I.harmonized(spark, root))
    event = F.when(F.col("wave") == 2019, event_time_utc("submitted_raw", ".")).otherwise(event_time_utc("submitted_raw", "/"))
    v = v.select("wave", "received_at", event.alias("event_at"))
    # Elapsed time, not calendar days, whose length varies with the session's time zone.
    delay = F.unix_micros("received_at") - F.unix_micros("event_at")
    late = {d: F.count_if(delay > d * 86_400_000_000) for d in (1, 7, 30)}
    return v.groupBy("wave").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("event_at").isNull()).alias("unparsed"),
        late[1].alias("late_1d"),
        late[7].alias("late_7d"),
        late[30].alias("late_30d"),
    )


def duplicate_submission_report(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: rows, versions, exact repeats, responses, edited responses, most versions."""
    h = I.harmonized(spark, root)
    per = h.groupBy("wave", "response_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("received_at").alias("_versions")
    )
    out = per.groupBy("wave").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_versions").alias("versions"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("_versions") >= 2).alias("edited_responses"),
        F.max("_versions").cast("bigint").alias("max_versions"),
    )
    return out.select(
        "wave", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats"),
        "responses", "edited_responses", "max_versions",
    )


def responses_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses per wave and submission day (newest version of each response)."""
    latest = latest_versions(I.harmonized(spark, root), count_versions=None)
    return latest.groupBy("wave", day_first_date("submitted_raw").alias("submitted_on")).agg(
        F.count(F.lit(1)).alias("responses")
    )


# ---------------------------------------------------------------- profiles


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs of every harmonised column, in one pass."""
    p = P.null_profile(I.harmonized(spark, root))
    return p.select("position", "column_name", "null_count", "row_count")


def null_profile_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """NULLs of every harmonised column per wave, in one pass."""
    p = P.null_profile(I.harmonized(spark, root), by=["wave"])
    return p.select("wave", "column_name", F.col("null_count").alias("nulls"), F.col("row_count").alias("rows"))


def nan_profile(spark: SparkSession, root: str) -> DataFrame:
    """NaN and NULL counts of every double column of each raw wave."""
    parts = [P.nan_profile(df, f"survey_{y}") for y, df in I.waves(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATEGORICAL_COLUMNS = ["is_male", "level", "company_size", "company_type", "work_language", "tech"]


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the categorical columns of the cleaned table."""
    return P.value_counts(I.cleaned(spark, root), CATEGORICAL_COLUMNS)


def value_counts_where(spark: SparkSession, root: str) -> DataFrame:
    """Rows per suspicious value: ages under 18 and Python-like technology spellings."""
    h = I.harmonized(spark, root)
    age = truncate_int("age")
    young = h.where(age < 18).groupBy(age.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    tech = F.col("tech")
    python = h.where(tech.contains("Py") | tech.contains("py")).groupBy(tech.alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return young.select(F.lit("young_age").alias("report"), "value", "count").unionByName(
        python.select(F.lit("python_like").alias("report"), "value", "count")
    )


SUMMARY_COLUMNS = ["salary", "total_comp", "total_comp_prev", "experience", "age", "vacation_days"]


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min, max of pay, experience, age and vacation (typed)."""
    return P.describe_numeric(I.cleaned(spark, root), SUMMARY_COLUMNS)


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every text column of the unified table."""
    return P.approx_distinct(I.harmonized(spark, root))


def median_total_pay(spark: SparkSession, root: str) -> DataFrame:
    """Median total pay of the model rows (exact: rank ceil(n/2))."""
    return rank_select(I.model_table(spark, root), [], "total_comp", 0.5, value_name="median_total_comp")


def pay_quantiles_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles of total pay per wave and level (rank error below n/10000)."""
    return approx_quantiles(I.model_table(spark, root), ["wave", "level"], "total_comp", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


# ---------------------------------------------------------------- technology names


def _tech_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = I.waves(spark, root, (2019, 2020))
    techs = ws[2019].select("tech").unionByName(ws[2020].select("tech"))
    return techs.groupBy("tech").agg(F.count(F.lit(1)).alias("rows"))


def tech_synonyms_regex(spark: SparkSession, root: str) -> DataFrame:
    """Distinct technology answers rewritten by the ordered pattern rules."""
    rules = I.rules(spark, root, "tech", "regex")
    return _tech_counts(spark, root).select("tech", regex_recode("tech", rules).alias("tech_canonical"), "rows")


def tech_synonyms_exact(spark: SparkSession, root: str) -> DataFrame:
    """Distinct technology answers mapped by the exact-match synonym list."""
    rules = I.rules(spark, root, "tech", "whole")
    return _tech_counts(spark, root).select("tech", whole_value_recode("tech", rules).alias("tech_canonical"), "rows")


# Fragments searched for when building technology synonym lists (case-sensitive).
TECH_FRAGMENTS = ["Py", "py", "script", "Script"]


def tech_contains_filter(spark: SparkSession, root: str, fragments=TECH_FRAGMENTS) -> DataFrame:
    """Technology spellings containing each fragment (case-sensitive), with row counts."""
    counts = _tech_counts(spark, root).where(F.col("tech").isNotNull())
    frag = F.array(*[F.lit(f) for f in fragments])
    return (
        counts.select(F.explode(frag).alias("fragment"), "tech", "rows")
        .where(F.col("tech").contains(F.col("fragment")))
    )


def canonical_tech(spark: SparkSession, root: str, c: str = "tech"):
    return whole_value_recode(regex_recode(c, I.rules(spark, root, "tech", "regex")), I.rules(spark, root, "tech", "whole"))


def tech_popularity_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Canonical technologies ranked by distinct responses per wave."""
    latest = latest_versions(I.harmonized(spark, root, (2019, 2020)), count_versions=None)
    t = latest.where(F.col("tech").isNotNull()).select("wave", canonical_tech(spark, root).alias("tech_canonical"))
    counts = t.groupBy("wave", "tech_canonical").agg(F.count(F.lit(1)).alias("responses"), F.lit(1).alias("one"))
    place = F.struct((-F.col("responses")).alias("fewest_last"), "tech_canonical").alias("place")
    ranked = running_totals(counts.select("wave", place, "responses", "one"), "wave", "place", ["responses", "one"])
    return ranked.select(
        "wave", "place.tech_canonical", "responses",
        (F.col("responses") / F.col("total_responses")).alias("share"),
        F.col("upto_one").cast("int").alias("rank"),
    )


# ---------------------------------------------------------------- pay reports


def _pay_by(c: DataFrame, by: list[str]) -> DataFrame:
    """Responses, mean and exact median total pay per group."""
    pay = rank_select(c, by, "total_comp", value_name="median_total_comp", count_name="responses", mean_name="mean_total_comp")
    return pay.select(*by, "responses", "mean_total_comp", "median_total_comp")


def pay_gap_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean total pay of men and women per level, and the relative gap."""
    m = I.model_table(spark, root)
    male, female = F.col("is_male"), ~F.col("is_male")
    out = m.groupBy("level").agg(
        F.count_if(male).alias("male_n"),
        F.count_if(female).alias("female_n"),
        F.avg(F.when(male, F.col("total_comp"))).alias("male_mean"),
        F.avg(F.when(female, F.col("total_comp"))).alias("female_mean"),
    )
    return out.select(
        "level", "male_n", "female_n", "male_mean", "female_mean",
        (F.col("female_n") / (F.col("male_n") + F.col("female_n"))).alias("female_share"),
        (1 - F.try_divide("female_mean", "male_mean")).alias("gap"),
    )


def pay_growth_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Growth of total pay over the previous year per wave: count, median and mean."""
    c = I.cleaned(spark, root).where(F.col("total_comp_prev") > 0)
    g = c.select("wave", (F.col("total_comp") / F.col("total_comp_prev") - 1).alias("growth"))
    med = rank_select(g, ["wave"], "growth", 0.5, value_name="median_growth", mean_name="mean_growth")
    return med.select("wave", "n", "median_growth", "mean_growth")


def city_key(spark: SparkSession, cities: DataFrame) -> DataFrame:
    """(city, key): key is the trimmed, NFC-normalised, lower-cased spelling.

    The Python normaliser runs once per distinct spelling, not once per row.
    """
    distinct = cities.select("city").where(F.col("city").isNotNull()).distinct()
    return distinct.select("city", F.lower(composed(F.trim("city"))).alias("key"))


def city_pay_ranking(spark: SparkSession, root: str, min_rows: int = 30, top: int = 10) -> DataFrame:
    """The best-paying cities by median total pay, among cities with at least min_rows rows."""
    c = I.cleaned(spark, root).where(F.col("city").isNotNull())
    counted = c.groupBy("city", "total_comp").agg(F.count(F.lit(1)).alias("c"))
    keyed = counted.join(city_key(spark, counted), "city").groupBy("key", "total_comp").agg(F.sum("c").alias("c"))
    med = at_rank(running_totals(keyed, "key", "total_comp", ["c"]), "key", "total_comp", "c", {"median_total_comp": 2})
    med = med.withColumnsRenamed({"key": "city", "n": "responses"})
    best = med.where(F.col("responses") >= min_rows).orderBy(F.col("median_total_comp").desc(), F.col("city").asc()).limit(top)
    w = Window.orderBy(F.col("median_total_comp").desc(), F.col("city").asc())
    return best.select(F.row_number().over(w).alias("rank"), "city", "responses", "median_total_comp")


def experience_pay_curve(spark: SparkSession, root: str) -> DataFrame:
    """Responses, mean and median total pay per year of experience."""
    return _pay_by(I.cleaned(spark, root), ["experience"])


def vacation_days_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vacation days per wave: missing and unreadable answers, mean, median and > 60 days."""
    c = I.cleaned(spark, root, keep_raw=True).where(F.col("wave").isin(2019, 2020))
    stats = c.groupBy("wave").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vacation_raw").isNull()).alias("missing"),
        F.count_if(F.col("vacation_raw").isNotNull() & F.col("vacation_days").isNull()).alias("unreadable"),
        F.avg("vacation_days").alias("mean_days"),
        F.count_if(F.col("vacation_days") > 60).alias("over_60"),
    )
    med = rank_select(c, ["wave"], "vacation_days", 0.5, value_name="median_days").drop("n")
    return stats.join(med, "wave", "left").select(
        "wave", "rows", "missing", "unreadable", "mean_days", F.col("median_days").cast("int").alias("median_days"), "over_60"
    )


def pay_histogram(spark: SparkSession, root: str, width: int = 10_000) -> DataFrame:
    """Rows per wave and total-pay band of `width` euros, with each band's share of its wave."""
    c = I.cleaned(spark, root)
    band = (F.floor(F.col("total_comp") / width) * width).cast("bigint")
    counts = c.groupBy("wave", band.alias("band_start")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("wave")))


# ---------------------------------------------------------------- further reports


def pay_by_work_language(spark: SparkSession, root: str) -> DataFrame:
    """Responses, mean and median total pay per wave and main work language (NULL is its own group)."""
    return _pay_by(I.cleaned(spark, root), ["wave", "work_language"])


def pay_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Responses, mean and median total pay per wave and merged company-size band (NULL is its own band)."""
    return _pay_by(I.cleaned(spark, root), ["wave", "company_size"])


def tech_pay_premium(spark: SparkSession, root: str, min_rows: int = 30) -> DataFrame:
    """Median total pay per canonical technology relative to its wave's median, for technologies with min_rows responses."""
    c = clean_latest_responses(spark, root).where(F.col("wave").isin(2019, 2020))
    c = c.select("wave", canonical_tech(spark, root).alias("tech_canonical"), "total_comp")
    waves = rank_select(c, ["wave"], "total_comp", value_name="wave_median").select("wave", "wave_median")
    techs = rank_select(
        c.where(F.col("tech_canonical").isNotNull()), ["wave", "tech_canonical"], "total_comp",
        value_name="median_total_comp", count_name="responses",
    )
    premium = F.try_divide("median_total_comp", "wave_median") - 1
    return techs.where(F.col("responses") >= min_rows).join(waves, "wave").select(
        "wave", "tech_canonical", "responses", "median_total_comp", "wave_median", premium.alias("premium")
    )


def replace_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised rows in which an age of 0, which stands for unknown, is the default age. Zeros elsewhere stay."""
    return C.replace_sentinel(I.harmonized(spark, root), ["age"], 0, C.UNKNOWN_AGE)


def high_pay_by_quantile(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """The modelling table with high pay meaning at least the given quantile of total pay, which is added as `threshold`."""
    m = I.model_table(spark, root)
    threshold = rank_select(m, [], "total_comp", fraction, value_name="threshold").first()
    value = F.lit(threshold["threshold"] if threshold else None).cast("double")
    return m.withColumn("sal_high", F.when(F.col("total_comp") >= value, 1.0).otherwise(0.0)).withColumn("threshold", value)


def publish_anonymous_responses(spark: SparkSession, root: str, at_least: int = 5) -> DataFrame:
    """Pay per response, such that at least `at_least` responses share wave, age band, gender, level and city.

    A rarer response first loses its city; if it is still rare, it is withheld. The
    numbers of both are published beside the table, as `report`.
    """
    c = clean_latest_responses(spark, root)
    traits = ["wave", "age_band", "is_male", "level", "city"]
    cities = city_key(spark, c)
    rows = c.join(cities, "city", "left").select(
        "wave", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "is_male", "level", F.col("key").alias("city"), "total_comp"
    )

    def with_alike(rows: DataFrame) -> DataFrame:
        """How many rows share a row's traits, counted before they are shuffled."""
        keyed = rows.withColumn("traits", F.struct(*traits))
        return keyed.join(keyed.groupBy("traits").agg(F.count(F.lit(1)).alias("alike")), "traits").drop("traits")

    rare = with_alike(rows).withColumn("no_city", (F.col("alike") < at_least) & F.col("city").isNotNull()).drop("alike")
    marked = with_alike(rare.withColumn("city", F.when(~F.col("no_city"), F.col("city")))).withColumn("withheld", F.col("alike") < at_least).persist()
    try:
        public = marked.where(~F.col("withheld")).select(*traits, "total_comp")
        report = marked.agg(F.count_if("withheld").alias("withheld"), F.count_if("no_city").alias("lost_city"))
        return publish_table(spark, "publish_anonymous_responses", root, {"table": public, "report": report}).read(public.schema, ["table"])
    finally:
        marked.unpersist()


def weight_waves_to_common_mix(spark: SparkSession, root: str) -> DataFrame:
    """A weight per response that gives every wave the same mix of levels, company types and gender.

    Each wave's mean total pay with and without weights is published beside the weights, as `report`.
    """
    m = to_model_rows(clean_latest_responses(spark, root), I.rules(spark, root, "company_type"))
    margins = ["level", "company_type", "is_male"]
    cells = m.groupBy("wave", *margins).agg(F.count(F.lit(1)).alias("n")).toPandas()
    weights = [tuple(r) for r in rake(cells, "wave", margins)[["wave", *margins, "weight"]].astype(object).to_numpy()]
    table = spark.createDataFrame(weights, "wave int, level string, company_type string, is_male boolean, weight double")
    rows = m.join(table, ["wave", *margins])
    weighted = rows.select("response_id", "wave", "weight")
    report = rows.groupBy("wave").agg(
        F.avg("total_comp").alias("mean_total_comp"),
        (F.sum(F.col("total_comp") * F.col("weight")) / F.sum("weight")).alias("weighted_mean_total_comp"),
    )
    return publish_table(spark, "weight_waves_to_common_mix", root, {"table": weighted, "report": report}).read(weighted.schema, ["table"])


def response_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every response with the period in which it held and the answers that it changed."""
    h = I.harmonized(spark, root)
    answers = [c for c in h.columns if c not in ("response_id", "wave", "received_at")]
    by_time = Window.partitionBy("wave", "response_id").orderBy("received_at")
    before = F.lag(F.struct(*answers)).over(by_time)
    # All versions of a response come together once, for repeats to collapse and for the periods.
    v = _versions(h.repartition("wave", "response_id")).select(
        "*",
        F.row_number().over(by_time).alias("version_no"),
        F.lead("received_at").over(by_time).alias("valid_to"),
        before.alias("before"),
    )
    edits = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(answers)]))
    changed = F.when(F.col("version_no") > 1, edits).otherwise(F.array().cast("array<string>"))
    return v.select(
        "response_id", "version_no", F.col("received_at").alias("valid_from"), "valid_to", changed.alias("changed"), "wave", *answers
    )


def adjusted_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """Pay gap between men and women per wave: over all rows, and among equal level, company type and experience."""
    m = to_model_rows(clean_latest_responses(spark, root), I.rules(spark, root, "company_type"))
    cells = m.groupBy("wave", "level", "company_type", "experience").agg(
        *[agg(F.when(who, F.col("total_comp"))).alias(f"{name}_{sex}")
          for sex, who in (("m", F.col("is_male")), ("w", ~F.col("is_male")))
          for name, agg in (("n", F.count), ("sum", F.sum))]
    )
    both = (F.col("n_m") > 0) & (F.col("n_w") > 0)
    waves = cells.groupBy("wave").agg(
        F.sum("n_w").alias("women"),
        F.coalesce(F.sum(F.when(both, F.col("n_w"))), F.lit(0)).alias("women_compared"),
        F.try_divide(F.sum("sum_w"), F.sum("n_w")).alias("mean_w"),
        F.try_divide(F.sum("sum_m"), F.sum("n_m")).alias("mean_m"),
        F.sum(F.when(both, F.col("sum_w"))).alias("paid"),
        F.sum(F.when(both, F.col("n_w") * F.col("sum_m") / F.col("n_m"))).alias("as_men"),
    )
    return waves.select(
        "wave", "women", "women_compared",
        (1 - F.try_divide("mean_w", "mean_m")).alias("raw_gap"),
        (1 - F.try_divide("paid", "as_men")).alias("adjusted_gap"),
    )


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: edited responses and how many changed seniority level between first and newest version."""
    h = I.harmonized(spark, root)
    per = h.groupBy("wave", "response_id").agg(
        F.count_distinct("received_at").alias("_versions"),
        F.min_by("level", "received_at").alias("_first"),
        F.max_by("level", "received_at").alias("_last"),
    ).where(F.col("_versions") >= 2)
    return per.groupBy("wave").agg(
        F.count(F.lit(1)).alias("edited_responses"),
        F.count_if(~F.col("_first").eqNullSafe(F.col("_last"))).alias("level_changed"),
    )


DRIFT_COLUMNS = ["level", "company_size", "company_type", "work_language", "gender"]


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category values of the harmonised waves with the waves they occur in, for those missing from some wave."""
    h = I.harmonized(spark, root)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DRIFT_COLUMNS])
    seen = h.select("wave", F.explode(pairs).alias("p")).where(F.col("p.value").isNotNull())
    per = seen.groupBy("p.column_name", "p.value", "wave").agg(F.count(F.lit(1)).alias("rows"))
    out = per.groupBy("column_name", "value").agg(
        F.array_sort(F.collect_list("wave")).alias("waves"), F.sum("rows").alias("rows")
    )
    return out.where(F.size("waves") < len(I.YEARS))
