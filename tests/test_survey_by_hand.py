"""The survey's rules on a few made-up responses, with results worked out by hand."""

import datetime
import tempfile

import pytest

from wavespark.plans import survey

from .small_survey import write_survey

NAN = float("nan")


@pytest.fixture(scope="module")
def root(spark):
    return write_survey(
        spark,
        tempfile.mkdtemp(prefix="wavespark-small-"),
        {
            2018: [
                {"response_id": 1, "salary": 70000.0, "company_size": "11-50", "age": 0.0, "city": None},
                {"response_id": 2, "salary": 500000.0, "experience_raw": "50", "gender": "Female ", "level": "Intern"},
                {"response_id": 3, "salary": 500001.0},
                {"response_id": 4, "salary": 50000.0, "gender": "Diverse"},
                {"response_id": 5, "salary": 50000.0, "experience_raw": "51", "age": 17.9},
            ],
            2019: [
                {"response_id": 11, "salary": 69000.0, "bonus": 999.0, "stocks": None, "vacation_raw": "27,5", "tech": "Pyrhon"},
                {"response_id": 12, "salary": 69000.0, "bonus": NAN, "stocks": 1000.0, "company_type": "Agency", "vacation_raw": "28 ", "tech": "JS"},
                {"response_id": 13, "salary": 499000.0, "bonus": 1000.5},
                {"response_id": 14, "salary": NAN, "bonus": 5.0, "salary_prev": 40000.0, "bonus_prev": NAN, "stocks_prev": 7.0},
                {"response_id": 15, "salary": 60000.0, "submitted_raw": "31.04.2019 10:00:00", "age": None, "tech": "python"},
            ],
            2020: [
                {"response_id": 21, "salary": 60000.0, "extras_raw": "10k", "salary_prev": 50000.0, "extras_prev_raw": " 5000.5 "},
                {"response_id": 22, "salary": 60000.0, "extras_raw": "1e4", "experience_raw": "2.9", "gender": "Female", "level": "Head"},
                {"response_id": 23, "salary": 60000.0, "experience_raw": "2,5", "vacation_raw": "30"},
                {"response_id": 24, "salary": None, "extras_raw": "5000", "salary_prev": None, "extras_prev_raw": "5000"},
                {"response_id": 25, "salary": 0.0, "extras_raw": "nan", "company_type": "Media", "experience_raw": "0"},
            ],
        },
    )


def by_id(df, *columns):
    return {r.response_id: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_total_pay_adds_what_is_known_to_the_base(spark, root):
    h = survey.harmonize_waves(spark, root)
    assert by_id(h, "total_comp", "total_comp_prev") == {
        1: (70000.0, None), 2: (500000.0, None), 3: (500001.0, None), 4: (50000.0, None), 5: (50000.0, None),
        11: (69999.0, None), 12: (70000.0, None), 13: (500000.5, None), 14: (None, 40007.0), 15: (60000.0, None),
        21: (60000.0, 55000.5), 22: (70000.0, None), 23: (60000.0, None), 24: (None, None), 25: (0.0, None),
    }
    answers = by_id(h, "wave", "vacation_raw", "tech")
    assert answers[1] == (2018, None, None) and answers[11] == (2019, "27,5", "Pyrhon")


def test_cleaning_keeps_values_at_the_limits_and_drops_those_beyond(spark, root):
    found = by_id(survey.clean_responses(spark, root), "age", "is_male", "experience", "company_size", "vacation_days", "submitted_on", "tech_canonical")
    day = datetime.date(2018, 12, 14)
    assert found == {
        1: (31, True, 5, "10-50", None, day, None),
        2: (40, False, 50, "10-50", None, day, None),
        11: (40, True, 5, "10-50", None, day, "Pyrhon"),
        12: (40, True, 5, "10-50", 28, day, "JS"),
        15: (31, True, 5, "10-50", None, None, "python"),
        21: (40, True, 5, "10-50", None, day, None),
        22: (40, False, 2, "10-50", None, day, None),
        25: (40, True, 0, "10-50", None, day, None),
    }


def test_model_table_keeps_listed_categories_and_labels_pay_from_the_threshold(spark, root):
    found = by_id(survey.prepare_model_table(spark, root), "company_type", "gender", "sal_high", "city", "tech")
    assert found == {
        1: ("Product", 1.0, 1.0, "None", "None"),
        11: ("Product", 1.0, 0.0, "Aachen", "Pyrhon"),
        12: ("Consulting / Agency", 1.0, 1.0, "Aachen", "JS"),
        15: ("Product", 1.0, 0.0, "Aachen", "python"),
        21: ("Product", 1.0, 0.0, "Aachen", "None"),
        22: ("Product", 0.0, 1.0, "Aachen", "None"),
    }
    assert {(r.wave, r.level): (r.rows, r.high) for r in survey.high_pay_label(spark, root).collect()} == {
        (2018, "Senior"): (1, 1), (2019, "Senior"): (3, 1), (2020, "Senior"): (1, 0), (2020, "Head"): (1, 1),
    }
    filled = {r.column_name: (r.filled, r.rows) for r in survey.fill_categorical(spark, root).collect()}
    assert filled == {"city": (1, 6), "position": (6, 6), "work_language": (6, 6), "company_size": (0, 6), "tech": (3, 6), "tech_canonical": (3, 6)}


def test_kept_and_dropped_categories_are_counted(spark, root):
    found = {(r.list, r.value): (r.allowed, r.rows) for r in survey.keep_categories(spark, root).collect()}
    assert found == {
        ("company_type", "Product"): (True, 6),
        ("company_type", "Consulting / Agency"): (True, 1),
        ("company_type", "Media"): (False, 1),
        ("level", "Senior"): (True, 6),
        ("level", "Head"): (True, 1),
        ("level", "Intern"): (False, 1),
    }


def test_stacked_waves_keep_every_value_and_pad_missing_columns(spark, root):
    found = by_id(survey.union_waves(spark, root), "wave", "salary", "bonus", "extras_raw", "vacation_raw")
    assert len(found) == 15
    assert found[3] == (2018, 500001.0, None, None, None)
    assert found[13] == (2019, 499000.0, 1000.5, None, None)
    assert found[21] == (2020, 60000.0, None, "10k", None)


def test_outliers_are_listed_from_the_limit_on(spark, root):
    found = {(r.response_id, r.rule, r.value) for r in survey.list_outliers(spark, root).collect()}
    assert found == {
        (2, "salary", 500000.0), (2, "total_comp", 500000.0), (2, "experience", 50.0),
        (3, "salary", 500001.0), (3, "total_comp", 500001.0), (5, "experience", 51.0), (13, "total_comp", 500000.5),
    }


def test_frequencies(spark, root):
    found = {(r.column_name, r.value): r["count"] for r in survey.value_counts(spark, root).collect()}
    assert {k[1]: n for k, n in found.items() if k[0] == "is_male"} == {"true": 6, "false": 2}
    assert {k[1]: n for k, n in found.items() if k[0] == "tech"} == {"Pyrhon": 1, "JS": 1, "python": 1, None: 5}
    suspicious = {(r.report, r.value, r["count"]) for r in survey.value_counts_where(spark, root).collect()}
    assert suspicious == {("young_age", "0", 1), ("young_age", "17", 1), ("python_like", "Pyrhon", 1), ("python_like", "python", 1)}


def test_nan_and_missing_are_counted_apart(spark, root):
    found = {(r.table_name, r.column_name): (r.nan_count, r.null_count, r.rows) for r in survey.nan_profile(spark, root).collect()}
    assert found["survey_2019", "salary"] == (1, 0, 5)
    assert found["survey_2019", "bonus"] == (1, 1, 5)
    assert found["survey_2020", "salary"] == (0, 1, 5)
    assert found["survey_2018", "age"] == (0, 0, 5)


def test_technologies_are_searched_by_fragments_in_their_exact_case(spark, root):
    found = {(r.fragment, r.tech, r.rows) for r in survey.tech_contains_filter(spark, root).collect()}
    assert found == {("Py", "Pyrhon", 1), ("py", "python", 1)}


def test_preview_is_the_first_page_by_id(spark, root):
    assert [r.response_id for r in survey.preview_rows(spark, root, 7).collect()] == [1, 2, 3, 4, 5, 11, 12]
