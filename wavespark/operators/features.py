"""From cleaned responses to model-ready features.

`prepare_model_table` applies the modelling allow-lists and labels; the
feature stages (fill values, category indexes, one-hot blocks, assembler and
scaler) are fitted on training rows only and packed into one `PipelineModel`
so they can be saved with the model and applied unchanged to new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavespark.functions.parsing import md5_bucket
from wavespark.functions.recode import whole_value_recode
from wavespark.operators.clean import CLEAN_COLUMNS
from wavespark.operators.quantiles import rank_select

# Company types and seniority levels the models are trained on (exact match).
MODEL_COMPANY_TYPES = ["Bank", "Bodyshop / Outsource", "Consulting / Agency", "Product", "Startup", "University"]
MODEL_LEVELS = ["Senior", "Middle", "Junior", "Principal", "Head", "Lead"]
# Total pay from which a response counts as high-paid (the survey's median).
HIGH_PAY_THRESHOLD = 70_000.0
# Text columns whose NULLs become the word None before encoding.
FILL_TEXT_COLUMNS = ["city", "position", "work_language", "company_size", "tech", "tech_canonical"]
MISSING_TEXT = "None"

MODEL_COLUMNS = CLEAN_COLUMNS + ["gender", "sal_high"]


def prepare_model_table(
    cleaned: DataFrame,
    type_rules: list[tuple[str, str]],
    threshold: float = HIGH_PAY_THRESHOLD,
    company_types: list[str] = MODEL_COMPANY_TYPES,
    levels: list[str] = MODEL_LEVELS,
    fill_text: bool = True,
) -> DataFrame:
    """Recode company types, keep the allow-listed types and levels, add labels, fill text."""
    df = cleaned.withColumn("company_type", whole_value_recode("company_type", type_rules))
    df = df.where(F.col("company_type").isin(company_types) & F.col("level").isin(levels))
    df = df.withColumn("gender", F.when(F.col("is_male"), 1.0).otherwise(0.0))
    df = df.withColumn("sal_high", F.when(F.col("total_comp") >= threshold, 1.0).otherwise(0.0))
    if fill_text:
        df = df.fillna(MISSING_TEXT, subset=FILL_TEXT_COLUMNS)
    return df.select(*MODEL_COLUMNS)


def with_split(df: DataFrame, key: str = "response_id", seed: int = 1, train_pct: int = 80) -> DataFrame:
    """Add bucket (0-99, from md5 of the key) and split (train/test): all rows of a key on one side."""
    b = md5_bucket(key, seed)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < train_pct, F.lit("train")).otherwise(F.lit("test"))
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns form a task's features and how its numeric NULLs are filled."""

    label: str
    categorical: tuple[str, ...] = ("level", "company_size", "company_type")
    numeric: tuple[str, ...] = ("gender", "age", "experience")
    fill_strategy: str = "median"
    fill_columns: tuple[str, ...] = ("age", "experience", "vacation_days", "total_comp_prev")

    def check(self) -> None:
        if self.label in self.categorical or self.label in self.numeric:
            raise ValueError(f"label {self.label!r} is also a feature; it would leak into the model")


PAY_FEATURES = FeatureSpec(label="total_comp")
HIGH_PAY_FEATURES = FeatureSpec(label="sal_high")
GENDER_FEATURES = FeatureSpec(
    label="gender",
    numeric=("age", "experience", "total_comp"),
    fill_strategy="mean",
    fill_columns=("total_comp", "age", "experience", "vacation_days", "total_comp_prev"),
)


def fill_values(train: DataFrame, columns: list[str], strategy: str) -> DataFrame:
    """(column_name, fill_value) fitted on training rows: mean, or median at rank ceil(k/2)."""
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_p")
    ).select("_p.*")
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    if strategy == "mean":
        fitted = long.groupBy("column_name").agg(F.avg("v").alias("fill_value"))
    elif strategy == "median":
        fitted = rank_select(long, ["column_name"], "v", 0.5, value_name="fill_value").drop("n")
    else:
        raise ValueError(f"unknown fill strategy {strategy}")
    return names.join(fitted, "column_name", "left")


def fill_report(df: DataFrame, train_filter, columns: list[str], strategy: str) -> DataFrame:
    """Fill values fitted on training rows and how many NULLs they replace over all rows."""
    fills = fill_values(df.where(train_filter), columns, strategy)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    counts = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_filled")) for c in columns])).alias("_p")
    ).select("_p.*")
    return fills.join(counts, "column_name")


def _num_name(c: str) -> str:
    return f"{c}_num"


def _idx_name(c: str) -> str:
    return f"{c}_idx"


def _vec_name(c: str) -> str:
    return f"{c}_vec"


def fit_feature_stages(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit fills, indexers, one-hot encoder and scaler on training rows only."""
    spec.check()
    fills = {r["column_name"]: r["fill_value"] for r in fill_values(train, list(spec.fill_columns), spec.fill_strategy).collect()}
    exprs = []
    for c in spec.numeric:
        v = f"CAST(`{c}` AS DOUBLE)"
        if c in fills and fills[c] is not None:
            v = f"coalesce({v}, CAST({float(fills[c])!r} AS DOUBLE))"
        exprs.append(f"{v} AS `{_num_name(c)}`")
    filler = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    cats = list(spec.categorical)
    indexer = StringIndexer(
        inputCols=cats, outputCols=[_idx_name(c) for c in cats], handleInvalid="skip", stringOrderType="frequencyDesc"
    ).fit(train)
    indexed = indexer.transform(filler.transform(train))
    # A category with a single value has no indicator entries, and the encoder refuses it.
    varied = [c for c, labels in zip(cats, indexer.labelsArray) if len(labels) > 1]
    encoders = []
    if varied:
        encoder = OneHotEncoder(inputCols=[_idx_name(c) for c in varied], outputCols=[_vec_name(c) for c in varied], dropLast=True)
        encoders = [encoder.fit(indexed)]
        indexed = encoders[0].transform(indexed)
    assembler = VectorAssembler(inputCols=[_vec_name(c) for c in varied] + [_num_name(c) for c in spec.numeric], outputCol="features")
    assembled = assembler.transform(indexed).select("features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True).fit(assembled)
    return PipelineModel(stages=[filler, indexer, *encoders, assembler, scaler])


def category_index(indexer_labels: dict[str, list[str]], train: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, idx, count): the fitted category dictionaries with training counts."""
    spark = train.sparkSession
    rows = [(c, v, i) for c in columns for i, v in enumerate(indexer_labels[c])]
    labels = spark.createDataFrame(rows, "column_name string, value string, idx int")
    counts = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_p")
    ).groupBy("_p.column_name", "_p.value").agg(F.count(F.lit(1)).alias("count"))
    return labels.join(counts, ["column_name", "value"], "left")


def one_hot_vectors(index: DataFrame) -> DataFrame:
    """k-1 indicator entries per category (dropLast): 1.0 at idx unless idx is the last one."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    with_k = index.withColumn("_k", k)
    vec = F.when(
        F.col("_k") > 1,
        F.transform(F.sequence(F.lit(0), F.col("_k") - 2), lambda i: F.when(i == F.col("idx"), 1.0).otherwise(0.0)),
    ).otherwise(F.array().cast("array<double>"))
    return with_k.select("column_name", "value", vec.alias("vec"))


def indexer_labels(stages: PipelineModel, spec: FeatureSpec) -> dict[str, list[str]]:
    indexer = stages.stages[1]
    return dict(zip(spec.categorical, indexer.labelsArray))
