"""Jobs that compare, explain and repair answers, over each response in its newest version."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavespark.functions.parsing import md5_bucket, truncate_int
from wavespark.functions.recode import whole_value_recode
from wavespark.operators import clean as C
from wavespark.operators import pay_analysis as PA
from wavespark.operators.changes import apply_changes, in_one_only, table_changes
from wavespark.operators.dedup import latest_versions
from wavespark.operators.features import prepare_model_table
from wavespark.operators.harmonize import WAVE_LAYOUTS
from wavespark.operators.running import at_rank, group_medians, many_tasks, running_totals
from wavespark.operators.sieve import sieve
from wavespark.operators.spelling import misspellings
from wavespark.plans import inputs as I
from wavespark.plans.survey import canonical_tech, city_key, clean_latest_responses, publish_table
from wavespark.plans.uploads import refresh_with_late_uploads
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir

#: Fewer responses than this are no basis for a comparison, and fewer than this are not published.
ENOUGH, PUBLIC = 30, 5


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepare_model_table(clean_latest_responses(spark, root), I.rules(spark, root, "company_type"))


def _part(names: list[str], columns: dict[str, T.DataType], kept: tuple[str, ...], label: str) -> Column:
    """A group's name and its columns; those outside `kept` are NULL."""
    return F.struct(F.lit(label).alias(names[0]), *[(F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])


def repair_monthly_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Salaries that were entered per month, times twelve.

    Twelve times such a salary is nearer, in ratio, to the median of its wave and level than the salary itself.
    """
    rows = clean_latest_responses(spark, root).withColumn("peers", F.struct("wave", "level"))
    rows = rows.join(group_medians(rows, "peers", "salary"), "peers")
    yearly = F.col("salary") * 12
    monthly = (F.col("salary") > 0) & (F.col("median") > 0) & (yearly > F.col("median") / sqrt(12)) & (yearly < F.col("median") * sqrt(12))
    return rows.withColumn("was_monthly", monthly).select(
        "response_id",
        "wave",
        "level",
        F.when(monthly, yearly).otherwise(F.col("salary")).alias("salary"),
        F.when(monthly, F.col("total_comp") + F.col("salary") * 11).otherwise(F.col("total_comp")).alias("total_comp"),
        "was_monthly",
    )


SHIFT_ANSWERS = ["age", "experience", "vacation_days", "salary", "total_comp"]


def wave_distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each numeric answer moved since the wave before: the largest gap between the two waves' cumulative
    shares, and the area between them, which is the answer's mean movement in its own unit."""
    c = clean_latest_responses(spark, root)
    answer = F.explode(F.array(*[F.struct(F.lit(a).alias("answer"), F.col(a).cast("double").alias("x")) for a in SHIFT_ANSWERS]))
    counted = c.select("wave", answer.alias("a")).where(F.col("a.x").isNotNull()).groupBy("wave", "a.answer", "a.x").agg(F.count("*").alias("c"))
    # A wave is compared with the one before it, and serves as such for the next.
    later = I.YEARS[1:]
    sides = F.array(F.struct(F.col("wave"), F.col("c").alias("n"), F.lit(0).alias("n_before")), F.struct((F.col("wave") + 1).alias("wave"), F.lit(0).alias("n"), F.col("c").alias("n_before")))
    both = counted.select("answer", "x", F.explode(sides).alias("s")).where(F.col("s.wave").isin(*later))
    both = both.groupBy(F.struct("answer", "s.wave").alias("what"), "x").agg(F.sum("s.n").alias("n"), F.sum("s.n_before").alias("n_before"))
    totals = running_totals(both, "what", "x", ["n", "n_before"])
    gap = F.abs(F.try_divide("upto_n", "total_n") - F.try_divide("upto_n_before", "total_n_before"))
    found = totals.groupBy("what").agg(
        F.first("total_n_before").alias("n_before"), F.first("total_n").alias("n"), F.max(gap).alias("max_gap"),
        F.when(F.max(gap).isNotNull(), F.coalesce(F.sum(gap * (F.col("next") - F.col("x"))), F.lit(0.0))).alias("moved"),
    )
    asked = spark.createDataFrame([(a, w) for a in SHIFT_ANSWERS for w in later], "answer string, wave int")
    return asked.join(found.select("what.*", "n_before", "n", "max_gap", "moved"), ["answer", "wave"], "left").select(
        "answer", "wave", F.coalesce("n_before", F.lit(0)).alias("n_before"), F.coalesce("n", F.lit(0)).alias("n"), "max_gap", "moved"
    )


CUBE = {"city": T.StringType(), "company_type": T.StringType(), "level": T.StringType(), "wave": T.IntegerType()}


def _pay_cells(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """How many rows share wave, level, merged company type, city as typed and total pay; `city` is the city's key."""
    merged = whole_value_recode("company_type", I.rules(spark, root, "company_type"))
    cells = rows.groupBy("wave", "level", "company_type", "city", "total_comp").agg(F.count("*").alias("c"))
    cells = cells.join(city_key(spark, cells), "city", "left")
    return cells.select("wave", "level", F.col("company_type").alias("typed_type"), merged.alias("company_type"), F.col("city").alias("typed_city"), F.col("key").alias("city"), "total_comp", "c")


def publish_pay_cube(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of total pay for every combination of wave, level, company type and city, at every level of detail."""
    cells = _pay_cells(spark, root, clean_latest_responses(spark, root))
    subsets = [tuple(c for i, c in enumerate(CUBE) if bits >> i & 1) for bits in range(1 << len(CUBE))]
    groups = F.explode(F.array(*[_part(["grouped_by"], CUBE, kept, ",".join(kept)) for kept in subsets]))
    # Every cell becomes one row per subset, so a task gets few of them.
    counted = many_tasks(cells).select(groups.alias("part"), "total_comp", "c").groupBy("part", "total_comp").agg(F.sum("c").alias("c"))
    quartiles = at_rank(running_totals(counted, "part", "total_comp", ["c"]), "part", "total_comp", "c", {"p25": 1, "median": 2, "p75": 3})
    cube = quartiles.where(F.col("n") >= PUBLIC).select(
        "part.grouped_by", "part.wave", "part.level", "part.company_type", "part.city", F.col("n").alias("responses"), "p25", "median", "p75"
    )
    return publish_table(spark, "publish_pay_cube", root, {"table": cube}).read(cube.schema)


#: Whom a response is compared with, closest first.
PEERS = {"company_type": ("wave", "level", "city", "company_type"), "city": ("wave", "level", "city"), "level": ("wave", "level"), "wave": ("wave",)}


def locate_pay_among_peers(spark: SparkSession, root: str) -> DataFrame:
    """Where every response's total pay stands among the closest comparable responses of which there are enough."""
    rows = clean_latest_responses(spark, root)
    cells = _pay_cells(spark, root, rows).withColumn("kind", F.struct(*CUBE))
    groups = F.array(*[F.struct(F.lit(i).alias("distance"), _part(["peers"], CUBE, kept, name).alias("part")) for i, (name, kept) in enumerate(PEERS.items())])
    cell = F.struct("wave", "level", F.col("typed_type").alias("company_type"), F.col("typed_city").alias("city"), "total_comp")
    # The peers follow from how many there are, whatever the pay: they are chosen once per kind of response.
    kinds = cells.groupBy("kind").agg(F.sum("c").alias("c")).select("kind", "c", "kind.*").select("kind", "c", F.explode(groups).alias("g")).select("kind", "c", "g.*")
    enough = kinds.groupBy("part").agg(F.sum("c").alias("n")).where((F.col("n") >= ENOUGH) | (F.col("part.peers") == "wave"))
    closest = kinds.join(enough, "part").groupBy("kind").agg(F.min_by("part", "distance").alias("part"))
    placed = cells.select(F.explode(groups).alias("g"), "total_comp", "c").groupBy("g.part", "total_comp").agg(F.sum("c").alias("c"))
    totals = running_totals(placed.join(enough.select("part"), "part"), "part", "total_comp", ["c"])
    position = (F.col("upto_c") - F.col("c") / 2) / F.col("total_c")
    places = totals.select("part", "total_comp", "total_c", position.alias("position"))
    medians = at_rank(totals, "part", "total_comp", "c", {"median": 2}).select("part", "median")
    found = cells.select(cell.alias("cell"), "kind", "total_comp").join(closest, "kind").join(places, ["part", "total_comp"]).drop("total_comp").join(medians, "part")
    keyed = rows.select("response_id", F.struct("wave", "level", "company_type", "city", "total_comp").alias("cell"))
    return keyed.join(found, "cell").select(
        "response_id", "cell.wave", "cell.total_comp", "part.peers", F.col("total_c").alias("responses"), "median", "position"
    )


def pay_gap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The pay gap between men and women per level, and the interval in which 95% of resampled gaps lie."""
    m = _model_rows(spark, root).select("level", "is_male", "total_comp")
    male, female = F.col("is_male"), ~F.col("is_male")
    gap = 1 - F.try_divide(F.avg(F.when(female, F.col("total_comp"))), F.avg(F.when(male, F.col("total_comp"))))
    levels = m.groupBy("level").agg(F.count_if(male).alias("men"), F.count_if(female).alias("women"), gap.alias("gap"))
    means = PA.resampled_means(m, ["level", "is_male"], "total_comp").groupBy("level", "resample").agg(
        F.max(F.when(male, F.col("mean"))).alias("m"), F.max(F.when(female, F.col("mean"))).alias("w")
    )
    drawn = means.groupBy("level").agg(F.percentile(1 - F.try_divide("w", "m"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    enough = (F.col("men") >= ENOUGH) & (F.col("women") >= ENOUGH)
    bounds = [F.when(enough, F.col("ends")[i]).alias(name) for i, name in enumerate(("lower", "upper"))]
    return levels.join(drawn, "level", "left").select("level", "men", "women", "gap", *bounds)


#: The answers that may explain pay, and whether each is text.
DRIVERS = {"level": True, "company_size": True, "company_type": True, "is_male": False, "age": False, "experience": False}


def pay_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much of the differences in total pay each answer explains: alone, and on average over all orders in which
    answers can join a least-squares fit."""
    m = _model_rows(spark, root).withColumn("is_male", F.col("is_male").cast("int")).select(*DRIVERS, "total_comp")
    lowest, highest = m.agg(F.min("total_comp"), F.max("total_comp")).first()
    if lowest == highest:
        return spark.createDataFrame([(a, None, None) for a in DRIVERS], "answer string, alone double, share double")
    # Around the middle of their range, squares of pay lose fewer digits.
    m = m.withColumn("total_comp", F.col("total_comp") - F.lit((lowest + highest) / 2))
    found = PA.contributions(*PA.moments(m, DRIVERS, "total_comp"), [*DRIVERS])
    return spark.createDataFrame([(a, *f) for a, f in found.items()], "answer string, alone double, share double")


#: Answers that can be filled, and the groups whose known values show how they relate to others, closest first.
FILLED = ["age", "salary_prev", "vacation_days"]
ALIKE = [("wave", "level", "company_type"), ("wave", "level"), ("wave",), ()]
ALIKE_TYPES = {"wave": T.IntegerType(), "level": T.StringType(), "company_type": T.StringType()}


def _related(value: Column) -> Column:
    """What a value says when others are known: years of age without experience, last salary per euro of this one."""
    by_salary = F.when(F.col("salary") > 0, value / F.col("salary"))
    return F.when(F.col("field") == "age", value - F.col("experience")).when(F.col("field") == "salary_prev", by_salary).otherwise(value)


def _estimate(related: Column) -> Column:
    return F.when(F.col("field") == "age", related + F.col("experience")).when(F.col("field") == "salary_prev", related * F.col("salary")).otherwise(related)


def _with_alike(rows: DataFrame) -> DataFrame:
    """Every row once for each group that it may be compared with: `distance`, 0 for the closest, and `part`."""
    groups = [
        F.struct(F.lit(i).alias("distance"), F.struct("field", "tested", F.lit(i).alias("distance"), *[(F.col(k) if k in kept else F.lit(None)).cast(t).alias(k) for k, t in ALIKE_TYPES.items()]).alias("part"))
        for i, kept in enumerate(ALIKE)
    ]
    return rows.select("*", F.explode(F.array(*groups)).alias("g")).select("*", "g.*").drop("g")


def impute_from_other_answers(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages, previous salaries and vacation days, estimated from a response's other answers.

    An age is the experience and what people of the same wave, level and company type are usually older than that; a
    previous salary is the usual share of the present one. `report` is published beside the table: the median error
    on a tenth of the known values, hidden from a fit of its own, and that of filling in the column's median.
    """
    h = latest_versions(I.harmonized(spark, root), count_versions=None).withColumn("age_given", truncate_int("age"))
    c = C.clean_columns(h, I.rules(spark, root, "company_size"), also=("age_given",)).where(C.keep_rule())
    c = c.withColumn("age", F.when(F.col("age_given") != 0, F.col("age_given")))
    rows = c.select("response_id", "wave", "level", "company_type", "experience", "salary", *[F.col(f).cast("double").alias(f) for f in FILLED])
    table = publish_table(spark, "impute_from_other_answers", root, {"known": rows})
    rows = table.read(rows.schema, ["known"])

    # `tested` tells the fit that doesn't see hidden values from the one that fills the gaps.
    hidden = md5_bucket("response_id", 7) < 10
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FILLED]))
    answers = rows.select("response_id", *ALIKE_TYPES, "experience", "salary", hidden.alias("hidden"), values.alias("f")).select("*", "f.*").drop("f")
    known, missing = answers.where(F.col("value").isNotNull()), answers.where(F.col("value").isNull())
    seen = known.withColumn("tested", F.lit(False)).union(known.where(~F.col("hidden")).withColumn("tested", F.lit(True)))
    usual = group_medians(_with_alike(seen.withColumn("related", _related(F.col("value")))), "part", "related")

    without_vacation = [year for year, layout in WAVE_LAYOUTS.items() if "vacation_raw" not in layout.optional_text]
    gaps = missing.where((F.col("field") != "vacation_days") | ~F.col("wave").isin(without_vacation)).withColumn("tested", F.lit(False))
    asked = _with_alike(gaps.union(known.where(F.col("hidden")).withColumn("tested", F.lit(True)))).join(usual, "part")
    asked = asked.where((F.col("n") >= ENOUGH) | (F.col("distance") == len(ALIKE) - 1))
    found = asked.groupBy("response_id", "field", "tested").agg(F.min_by(_estimate(F.col("median")), "distance").alias("estimate"), F.first("value").alias("value"))

    plain = group_medians(known.where(~F.col("hidden")), "field", "value").select("field", F.col("median").alias("plain"))
    errors = F.array(*[F.struct("field", F.lit(how).alias("filled_with"), F.abs(F.col(guess) - F.col("value")).alias("error")) for how, guess in (("other answers", "estimate"), ("median", "plain"))])
    errors = found.where("tested").join(plain, "field").select(F.explode(errors).alias("e")).select(F.struct("e.field", "e.filled_with").alias("of"), "e.error")
    report = group_medians(errors, "of", "error").select("of.*", "n", F.col("median").alias("median_error"))

    filled = found.where(~F.col("tested") & F.col("estimate").isNotNull()).groupBy("response_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "estimate"))).alias("new"))
    imputed = F.coalesce(F.array_sort(F.map_keys("new")), F.array().cast("array<string>"))
    done = rows.join(filled, "response_id", "left").select(
        "response_id", "wave", *[F.coalesce(f, F.try_element_at("new", F.lit(f))).alias(f) for f in FILLED], imputed.alias("imputed")
    )
    table.commit({"table": done, "report": report})
    return table.read(done.schema, ["table"])


SPELT = ["gender", "level", "work_language", "company_type", "position", "tech"]


def suggest_recode_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that would replace misspelt answers, which no rule covers yet, by the commonest spelling of their group."""
    latest = latest_versions(I.harmonized(spark, root), count_versions=None)
    merged = {"company_type": whole_value_recode("company_type", I.rules(spark, root, "company_type")), "tech": canonical_tech(spark, root)}
    answers = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), merged.get(f, F.col(f)).alias("value")) for f in SPELT]))
    spellings = latest.select(answers.alias("a")).where(F.col("a.value").isNotNull()).groupBy("a.field", "a.value").agg(F.count("*").alias("responses"))
    return misspellings(spellings)


RESPONSE = ["wave", "response_id"]


def publish_refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """What late uploads change in the published table: responses added, removed and changed.

    The changes are written as a table of their own and applied to the published one, so readers need only them. Each
    wave is a part of the published table, and only waves with changes are written again.
    """
    before = clean_latest_responses(spark, root)
    published = VersionedTable(spark, job_dir(spark, "published_responses", root))
    published.commit({str(year): before.where(F.col("wave") == year) for year in I.YEARS}, drop=[*published.paths()])
    refreshed = refresh_with_late_uploads(spark, root)
    # A version from the export has the same answers before and after, so responses that keep theirs needn't be compared.
    version = [*RESPONSE, "received_at", "source"]
    replaced = in_one_only(before.withColumn("source", F.lit("survey")), refreshed, version)
    old, new = (sieve(rows, replaced, RESPONSE)[0] for rows in (before, refreshed.drop("source")))
    changes = table_changes(old, new, RESPONSE)
    changes = publish_table(spark, "publish_refresh_changes", root, {"table": changes}).read(changes.schema)
    waves = [r.wave for r in changes.select("wave").distinct().collect()]
    published.commit({
        str(year): apply_changes(published.read(before.schema, [str(year)]), changes.where(F.col("wave") == year), RESPONSE) for year in waves
    })
    return changes
