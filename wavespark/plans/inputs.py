"""Shared inputs of the survey jobs: raw waves, rule lists, harmonised, cleaned and model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavespark.functions.recode import load_rules
from wavespark.operators.clean import clean_responses
from wavespark.operators.features import prepare_model_table
from wavespark.operators.harmonize import harmonize_waves
from wavespark.sources.tables import read_table, read_waves

YEARS = (2018, 2019, 2020)


def waves(spark: SparkSession, root: str, years=YEARS) -> dict[int, DataFrame]:
    return read_waves(spark, root, years)


def rules_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recode_rules")


def rules(spark: SparkSession, root: str, field: str, mode: str = "whole") -> list[tuple[str, str]]:
    return load_rules(rules_table(spark, root), field, mode)


def harmonized(spark: SparkSession, root: str, years=YEARS) -> DataFrame:
    return harmonize_waves(waves(spark, root, years))


def cleaned(spark: SparkSession, root: str, keep_raw: bool = False, years=YEARS) -> DataFrame:
    return clean_responses(harmonized(spark, root, years), rules(spark, root, "company_size"), keep_raw)


def model_table(spark: SparkSession, root: str, fill_text: bool = True) -> DataFrame:
    return prepare_model_table(cleaned(spark, root), rules(spark, root, "company_type"), fill_text=fill_text)
