"""Jobs that compare, explain and repair answers: against SQL, brute force, and the laws they keep."""

import itertools
import math
import statistics
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavespark.operators import pay_analysis
from wavespark.operators.changes import apply_changes
from wavespark.operators.running import at_rank, running_totals
from wavespark.operators.spelling import misspellings
from wavespark.plans import insights, insights_sql
from wavespark.plans.survey import clean_latest_responses
from wavespark.plans.uploads import refresh_with_late_uploads
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir

from .helpers import duck, rows
from .small_survey import write_survey

STATED = ["repair_monthly_salaries", "wave_distribution_shift", "publish_pay_cube", "locate_pay_among_peers", "publish_refresh_changes"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    want = duck(root).sql(getattr(insights_sql, f"{name.upper()}_SQL")).fetchall()
    assert rows(getattr(insights, name)(spark, root).collect()) == rows(want)


def test_running_totals_cross_task_borders(spark):
    values = [("a", x % 700, 1 + x % 3) for x in range(2000)] + [(None, 5, 2)]
    counted = spark.createDataFrame(values, "g string, x int, c int").groupBy(F.struct("g").alias("g"), "x").agg(F.sum("c").alias("c"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = running_totals(counted, "g", "x", ["c"]).persist()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    own = {x: sum(c for g, v, c in values if g == "a" and v == x) for x in range(700)}
    sums = [*itertools.accumulate(own.values())]
    found = sorted((r.x, r.next, r.c, r.upto_c, r.total_c) for r in totals.where("g.g = 'a'").collect())
    assert found == [(x, x + 1 if x < 699 else None, own[x], sums[x], sums[-1]) for x in own]
    every = sorted(v for g, v, c in values for _ in range(c) if g == "a")
    ranks = {r.g.g: (r.n, r.low, r.high) for r in at_rank(totals, "g", "x", "c", {"low": 1, "high": 3}).collect()}
    assert ranks == {"a": (len(every), every[math.ceil(len(every) / 4) - 1], every[math.ceil(len(every) * 3 / 4) - 1]), None: (2, 5, 5)}


def test_a_wave_that_is_the_last_one_plus_a_constant_moved_by_it(spark, scratch):
    pay = [41000.0, 52000.0, 52000.0, 60500.0, 75000.0]
    waves = {y: [{"response_id": y * 100 + i, "salary": p + 1500 * (y - 2018)} for i, p in enumerate(pay)] for y in (2018, 2019)}
    found = {(r.answer, r.wave): r for r in insights.wave_distribution_shift(spark, write_survey(spark, scratch, waves)).collect()}
    assert len(found) == 10 and found["salary", 2019].moved == pytest.approx(1500)
    assert (found["age", 2019].moved, found["age", 2019].max_gap) == (0.0, 0.0)
    assert (found["salary", 2020].n_before, found["salary", 2020].n, found["salary", 2020].moved) == (5, 0, None)


def test_monthly_salaries_are_repaired_and_low_yearly_ones_left(spark, scratch):
    pay = [79000.0, 79000.0, 79000.0, 6000.0, 30000.0, 10.0, 0.0]
    waves = {2019: [{"response_id": i, "salary": p, "bonus": 500.0} for i, p in enumerate(pay)]}
    # The median of these seven is 30000, so a month's 6000 is still nearer to it when taken twelve times.
    found = {r.response_id: (r.salary, r.total_comp, r.was_monthly) for r in insights.repair_monthly_salaries(spark, write_survey(spark, scratch, waves)).collect()}
    assert found[3] == (72000.0, 72500.0, True)
    assert all(found[i] == (p, p + 500, False) for i, p in enumerate(pay) if i != 3)


def test_changes_lead_from_the_published_table_to_the_refreshed_one(spark, data_root):
    root = f"{data_root}/sf0.001"
    changes = insights.publish_refresh_changes(spark, root)
    before, after = clean_latest_responses(spark, root), refresh_with_late_uploads(spark, root).drop("source")
    once = apply_changes(before, changes, insights.RESPONSE)
    published = VersionedTable(spark, job_dir(spark, "published_responses", root)).read(before.schema)
    want = rows(after.select(*before.columns).collect())
    assert rows(once.collect()) == rows(apply_changes(once, changes, insights.RESPONSE).collect()) == rows(published.collect()) == want
    assert changes.count() > 0 and rows(before.collect()) != want


def alike(a, b):
    """Equal, or one character inserted, removed or replaced, the longer word having five at least."""
    if a == b:
        return True
    if max(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == (short if len(short) < len(long) else short[:i] + short[i + 1 :]) for i in range(len(long)))


def test_misspellings_agree_with_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    bases = ["Python", "Postgres", "Kotlin", "Kotlyn", "Java", "Lava", "C#", "Data Engineer", "über uns", "überuns"]
    made = {b: int(rng.integers(1, 9)) for b in bases}
    for _ in range(250):
        word = [*str(rng.choice(bases))]
        for _ in range(rng.integers(1, 3)):
            i = int(rng.integers(len(word)))
            word[i : i + int(rng.integers(2))] = rng.choice(["", " ", "x", "é", word[i].upper()])
            word = word or ["x"]
        made["".join(word)] = int(rng.integers(1, 9))
    values = [*made]
    key = {v: unicodedata.normalize("NFC", v).lower().replace(" ", "") for v in values}
    group = {v: v for v in values}
    for a, b in itertools.combinations(values, 2):
        if alike(key[a], key[b]) and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {v: new if g == old else g for v, g in group.items()}
    names = {g: min((v for v in values if group[v] == g), key=lambda v: (-made[v], v)) for g in set(group.values())}
    expected = {("tech", v, names[group[v]], made[v]) for v in values if names[group[v]] != v}
    table = spark.createDataFrame([("tech", v, n) for v, n in made.items()] + [("level", "Pythom", 1)], "field string, value string, responses long")
    found = {tuple(r) for r in misspellings(table).collect()}
    assert found == expected and len(expected) > 50


def test_suggested_rules_cover_what_existing_ones_do_not(spark, scratch):
    waves = {2020: [{"response_id": i, "salary": 1.0, "tech": t, "level": v} for i, (t, v) in enumerate([("Python", "Senior"), ("Python", "Senior"), ("Pyrhon", "senior"), ("Pythön", "Head")])]}
    found = {tuple(r) for r in insights.suggest_recode_rules(spark, write_survey(spark, scratch, waves)).collect()}
    assert found == {("level", "senior", "Senior", 1), ("tech", "Pythön", "Python", 1)}


def test_gap_intervals_agree_with_drawing_every_response_anew(spark, scratch):
    rng = np.random.default_rng(2)
    men, women = rng.lognormal(11.2, 0.3, 90).round(), rng.lognormal(11.1, 0.4, 45).round()
    waves = {2018: [{"response_id": i, "salary": float(p), "gender": "Male" if i < 90 else "Female"} for i, p in enumerate([*men, *women])]}
    waves[2018] += [{"response_id": 200 + i, "salary": 5e4, "level": "Head", "gender": g} for i, g in enumerate(["Male"] * 40 + ["Female"] * 29)]
    root = write_survey(spark, scratch, waves)
    found = {r.level: r for r in insights.pay_gap_intervals(spark, root).collect()}
    draws = [1 - rng.choice(women, 45).mean() / rng.choice(men, 90).mean() for _ in range(40_000)]
    lower, upper = np.quantile(draws, [0.025, 0.975])
    senior = found["Senior"]
    assert (senior.men, senior.women, senior.gap) == (90, 45, pytest.approx(1 - women.mean() / men.mean()))
    assert max(abs(senior.lower - lower), abs(senior.upper - upper)) < (upper - lower) / 10
    assert (found["Head"].gap, found["Head"].lower, found["Head"].upper) == (0.0, None, None)
    assert rows(insights.pay_gap_intervals(spark, root).collect()) == rows(found.values())


def test_contributions_agree_with_fitting_every_order(spark):
    rng = np.random.default_rng(6)
    answers = {"level": True, "size": True, "age": False}
    made = [(str(a), str(b), int(c), float(5 * a + b * b + 0.1 * c + rng.normal())) for a, b, c in zip(rng.integers(3, size=200), rng.integers(4, size=200), rng.integers(20, 60, size=200))]
    found = pay_analysis.contributions(*pay_analysis.moments(spark.createDataFrame(made, "level string, size string, age int, pay double"), answers, "pay"), [*answers])
    y = np.array([r[3] for r in made])
    columns = {"level": [[float(r[0] == str(v)) for r in made] for v in range(3)], "size": [[float(r[1] == str(v)) for r in made] for v in range(4)], "age": [[float(r[2]) for r in made]]}

    def fit(own):
        x = np.array([[1.0] * len(y), *[c for a in own for c in columns[a]]]).T
        return 1 - ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    for a in answers:
        rises = [fit(order[: order.index(a) + 1]) - fit(order[: order.index(a)]) for order in itertools.permutations(answers)]
        assert found[a] == (pytest.approx(fit([a])), pytest.approx(statistics.mean(rises)))


def test_drivers_of_equal_pay_are_unknown(spark, scratch):
    root = write_survey(spark, scratch, {2018: [{"response_id": i, "salary": 5e4, "experience_raw": str(i)} for i in range(5)]})
    assert {tuple(r) for r in insights.pay_drivers(spark, root).collect()} == {(a, None, None) for a in insights.DRIVERS}


def test_filled_answers_are_nearer_than_the_median_and_known_ones_unchanged(spark, data_root):
    root = f"{data_root}/sf0.01"
    found = insights.impute_from_other_answers(spark, root)
    report = VersionedTable(spark, job_dir(spark, "impute_from_other_answers", root))
    errors = {(r.field, r.filled_with): r.median_error for r in spark.read.parquet(*report.paths(["report"]).values()).collect()}
    for field in ("age", "salary_prev"):
        assert errors[field, "other answers"] < errors[field, "median"]
    clean = clean_latest_responses(spark, root).select("response_id", F.col("salary_prev").alias("known"), F.col("vacation_days").alias("days"))
    both = found.join(clean, "response_id")
    assert both.count() == found.count() == clean.count()
    assert both.where("known IS NOT NULL AND salary_prev <> known OR days IS NOT NULL AND vacation_days <> days").isEmpty()
    assert both.where("age IS NULL OR salary_prev IS NULL OR (vacation_days IS NULL) <> (wave = 2018)").isEmpty()
    assert both.where("array_contains(imputed, 'salary_prev') <> (known IS NULL) OR imputed <> array_sort(imputed)").isEmpty()
