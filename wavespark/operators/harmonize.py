"""Map differently shaped survey waves onto one schema and stack them.

Each wave is described by a `WaveLayout`: which columns it must have and how
its total pay (base plus add-ons) is derived. Harmonising is one projection
per wave followed by a union by name, so the whole step is a single
narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.functions.parsing import decimal_text, nan_to_null

UNIFIED_COLUMNS = [
    "response_id",
    "wave",
    "received_at",
    "submitted_raw",
    "age",
    "gender",
    "city",
    "position",
    "experience_raw",
    "level",
    "work_language",
    "company_size",
    "company_type",
    "salary",
    "salary_prev",
    "total_comp",
    "total_comp_prev",
    "vacation_raw",
    "tech",
]

PASS_THROUGH = [
    "response_id",
    "submitted_raw",
    "gender",
    "city",
    "position",
    "experience_raw",
    "level",
    "work_language",
    "company_size",
    "company_type",
]

DOUBLE_ANSWERS = ["age", "salary", "salary_prev"]


def _addon(c: Column) -> Column:
    """A missing or unreadable add-on counts as 0."""
    return F.coalesce(c, F.lit(0.0))


@dataclass(frozen=True)
class WaveLayout:
    year: int
    total_comp: Callable[[], Column]
    total_comp_prev: Callable[[], Column]
    optional_text: tuple[str, ...] = ()


def _num(name: str) -> Column:
    return nan_to_null(F.col(name))


WAVE_LAYOUTS: dict[int, WaveLayout] = {
    2018: WaveLayout(
        2018,
        total_comp=lambda: _num("salary"),
        total_comp_prev=lambda: F.lit(None).cast("double"),
    ),
    2019: WaveLayout(
        2019,
        total_comp=lambda: _num("salary") + _addon(_num("bonus")) + _addon(_num("stocks")),
        total_comp_prev=lambda: _num("salary_prev") + _addon(_num("bonus_prev")) + _addon(_num("stocks_prev")),
        optional_text=("vacation_raw", "tech"),
    ),
    2020: WaveLayout(
        2020,
        total_comp=lambda: _num("salary") + _addon(decimal_text("extras_raw")),
        total_comp_prev=lambda: _num("salary_prev") + _addon(decimal_text("extras_prev_raw")),
        optional_text=("vacation_raw", "tech"),
    ),
}


def harmonize_wave(df: DataFrame, layout: WaveLayout, also: tuple[str, ...] = ()) -> DataFrame:
    """Project one raw wave onto the unified columns (NaN -> NULL in double answers), keeping the columns `also`."""
    cols = {
        "wave": F.lit(layout.year).cast("int"),
        "received_at": F.col("received_at"),
        **{c: F.col(c) for c in PASS_THROUGH},
        **{c: _num(c) for c in DOUBLE_ANSWERS},
        "total_comp": layout.total_comp(),
        "total_comp_prev": layout.total_comp_prev(),
        "vacation_raw": F.col("vacation_raw") if "vacation_raw" in layout.optional_text else F.lit(None).cast("string"),
        "tech": F.col("tech") if "tech" in layout.optional_text else F.lit(None).cast("string"),
    }
    return df.select(*[cols[c].alias(c) for c in UNIFIED_COLUMNS], *also)


def harmonize_waves(waves: dict[int, DataFrame], layouts: dict[int, WaveLayout] = WAVE_LAYOUTS) -> DataFrame:
    """Stack the harmonised waves; repeats and edited versions are all kept."""
    if not waves:
        raise ValueError("no waves given")
    parts = [harmonize_wave(df, layouts[year]) for year, df in sorted(waves.items())]
    return reduce(DataFrame.unionByName, parts)


def union_waves(waves: dict[int, DataFrame]) -> DataFrame:
    """Stack raw waves by column name; columns a wave lacks become NULL. Values untouched."""
    parts = [df.withColumn("wave", F.lit(year).cast("int")) for year, df in sorted(waves.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
