"""Modelling jobs: split, feature stages, trees, elastic net and their metrics.

Feature stages are always fitted on training rows only, then applied to all
rows. The fitted stages and model are saved together as one PipelineModel in
a model registry under the shared checkpoint folder, so later scoring jobs
load exactly what was trained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavespark.operators import features as FE
from wavespark.operators import models as MO
from wavespark.plans import inputs as I
from wavespark.sources.versioned import VersionedTable
from wavespark.sources.workspace import job_dir

KEYS = ["response_id", "received_at", "split"]


def split_model_table(spark: SparkSession, root: str) -> DataFrame:
    return FE.with_split(I.model_table(spark, root))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


@dataclass
class FittedTask:
    rows: DataFrame  # model table with split
    stages: PipelineModel  # fitted feature stages
    features: DataFrame  # keys, label and scaled_features of the rows whose categories are indexed

    def release(self) -> None:
        self.features.unpersist()
        self.rows.unpersist()


def fit_task(spark: SparkSession, root: str, spec: FE.FeatureSpec) -> FittedTask:
    """Fit a task's feature stages on its training rows and build features for all rows.

    The model rows are read several times while fitting (fill values, category
    counts, scales), so they are persisted once instead of re-running the
    cleaning from the raw scans on every pass.
    """
    used = dict.fromkeys([*KEYS, "bucket", spec.label, *spec.categorical, *spec.numeric, *spec.fill_columns])
    rows = split_model_table(spark, root).select(*used).persist(StorageLevel.MEMORY_AND_DISK)
    stages = FE.fit_feature_stages(_train(rows), spec)
    feats = stages.transform(rows).select(*KEYS, spec.label, "scaled_features").persist(StorageLevel.MEMORY_AND_DISK)
    return FittedTask(rows, stages, feats)


# ---------------------------------------------------------------- split and fills


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per response: md5 bucket and train/test side (about 80/20)."""
    ids = I.model_table(spark, root).select("response_id").distinct()
    return FE.with_split(ids).select("response_id", "bucket", "split")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean fill values of the gender task, fitted on training rows, with NULLs replaced."""
    rows = split_model_table(spark, root)
    spec = FE.GENDER_FEATURES
    return FE.fill_report(rows, F.col("split") == "train", list(spec.fill_columns), spec.fill_strategy)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Median fill values of the pay tasks, fitted on training rows, with NULLs replaced."""
    rows = split_model_table(spark, root)
    spec = FE.PAY_FEATURES
    return FE.fill_report(rows, F.col("split") == "train", list(spec.fill_columns), spec.fill_strategy)


# ---------------------------------------------------------------- categories and vectors


def string_index(spark: SparkSession, root: str) -> DataFrame:
    """Category dictionaries of level, company size and company type fitted on training rows."""
    cats = list(FE.PAY_FEATURES.categorical)
    train = _train(split_model_table(spark, root))
    indexer = StringIndexer(
        inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="skip", stringOrderType="frequencyDesc"
    ).fit(train)
    return FE.category_index(dict(zip(cats, indexer.labelsArray)), train, cats)


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator vector (last category dropped) of every indexed category value."""
    return FE.one_hot_vectors(string_index(spark, root))


def features_of(spark: SparkSession, root: str, spec: FE.FeatureSpec) -> DataFrame:
    """Fit the stages, release the fitting caches, and return the features as a lazy plan."""
    t = fit_task(spark, root, spec)
    t.release()
    return t.stages.transform(split_model_table(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The pay tasks' feature vector of every modelling row with indexed categories."""
    feats = features_of(spark, root, FE.PAY_FEATURES)
    return feats.select(*KEYS, vector_to_array("features").alias("features"))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features divided by their training standard deviation (no centring)."""
    feats = features_of(spark, root, FE.PAY_FEATURES)
    return feats.select(*KEYS, vector_to_array("scaled_features").alias("scaled_features"))


def gender_features(spark: SparkSession, root: str) -> DataFrame:
    """The gender task's raw and scaled features (gender itself is never a feature)."""
    feats = features_of(spark, root, FE.GENDER_FEATURES)
    return feats.select(
        *KEYS, vector_to_array("features").alias("features"), vector_to_array("scaled_features").alias("scaled_features")
    )


# ---------------------------------------------------------------- models


def model_registry(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, job_dir(spark, "models", root))


HIGH_PAY_MODEL = "high_pay_tree"


def fit_high_pay(spark: SparkSession, root: str, save: bool = True):
    """Fit the depth-5 high-pay tree on training features; save stages and tree together."""
    t = fit_task(spark, root, FE.HIGH_PAY_FEATURES)
    tree = MO.tree_classifier("sal_high", 5).fit(_train(t.features))
    model = PipelineModel(stages=[*t.stages.stages, tree])
    if save:
        registry = model_registry(spark, root)
        path = registry.new_path(HIGH_PAY_MODEL)
        model.write().save(path)
        registry.register(HIGH_PAY_MODEL, path, "pipeline_model")
    return t, tree


def load_high_pay(spark: SparkSession, root: str) -> PipelineModel:
    """The saved high-pay model; trained and saved first if none exists yet."""
    paths = model_registry(spark, root).paths([HIGH_PAY_MODEL])
    if not paths:
        fit_high_pay(spark, root)
        paths = model_registry(spark, root).paths([HIGH_PAY_MODEL])
    return PipelineModel.load(paths[HIGH_PAY_MODEL])


def _classifier_report(spark: SparkSession, t: FittedTask, tree, label: str, with_test_rows: bool) -> DataFrame:
    scored = MO.positive_probability(tree.transform(t.features.where(F.col("split") == "test")))
    auc = MO.auc_report(scored, "p1", label).first()["auc"]
    counts = {r["split"]: r["n"] for r in t.features.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_scored = counts.get("train", 0), counts.get("test", 0)
    if with_test_rows:
        n_test = t.rows.where(F.col("split") == "test").count()
        out = spark.createDataFrame([(n_train, n_test, n_scored, auc)], "n_train bigint, n_test bigint, n_scored bigint, auc double")
    else:
        out = spark.createDataFrame([(n_train, n_scored, auc)], "n_train bigint, n_scored bigint, auc double")
    t.release()
    return out


def high_pay_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 tree for total pay >= 70000: training size, test sizes and test AUC on probability."""
    t, tree = fit_high_pay(spark, root)
    return _classifier_report(spark, t, tree, "sal_high", with_test_rows=True)


def gender_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Depth-10 tree predicting gender from job and pay: an AUC near 0.5 shows no leak."""
    t = fit_task(spark, root, FE.GENDER_FEATURES)
    tree = MO.tree_classifier("gender", 10).fit(_train(t.features))
    return _classifier_report(spark, t, tree, "gender", with_test_rows=False)


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """The high-pay tree's probability and prediction for every held-out test row."""
    t, tree = fit_high_pay(spark, root, save=False)
    t.release()
    test = t.stages.transform(split_model_table(spark, root).where(F.col("split") == "test"))
    scored = MO.positive_probability(tree.transform(test))
    return scored.select("response_id", "received_at", F.col("p1").alias("probability"), F.col("pred1").alias("prediction"))


def _split_metrics(spark: SparkSession, t: FittedTask, model, label: str) -> DataFrame:
    """Per-split n, rmse and r2 of a fitted model; computed now, then the caches are released."""
    m = MO.regression_metrics(model.transform(t.features), "prediction", label, by=["split"])
    rows = m.select("split", "n", "rmse", "r2").collect()
    t.release()
    return spark.createDataFrame(rows, "split string, n bigint, rmse double, r2 double")


def _feature_names(stages: PipelineModel, spec: FE.FeatureSpec) -> list[str]:
    labels = FE.indexer_labels(stages, spec)
    names = [f"{c}={v}" for c in spec.categorical for v in labels[c][:-1]]
    return names + list(spec.numeric)


def pay_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net fit of total pay; RMSE and R2 on training and test rows.

    The coefficients and intercept are written next to the saved model.
    """
    t = fit_task(spark, root, FE.PAY_FEATURES)
    lr = MO.elastic_net("total_comp").fit(_train(t.features))
    names = _feature_names(t.stages, FE.PAY_FEATURES)
    coef = [(n, float(v)) for n, v in zip(names, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    registry = model_registry(spark, root)
    registry.commit({"pay_elastic_net_coefficients": spark.createDataFrame(coef, "term string, value double").coalesce(1)})
    return _split_metrics(spark, t, lr, "total_comp")


def pay_tree_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression tree of total pay; RMSE and R2 on training and test rows."""
    t = fit_task(spark, root, FE.PAY_FEATURES)
    tree = MO.tree_regressor("total_comp", 5).fit(_train(t.features))
    return _split_metrics(spark, t, tree, "total_comp")


def compare_pay_models(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Cross-validated error of the plain mean, the elastic net and the tree in predicting total pay.

    Every stage is fitted on the other folds only. All versions of a response are in one fold.
    """
    spec = FE.PAY_FEATURES
    used = dict.fromkeys(["bucket", spec.label, *spec.categorical, *spec.numeric, *spec.fill_columns])
    rows = split_model_table(spark, root).select(*used).withColumn("fold", F.col("bucket") % folds).persist()
    models = ["mean", "elastic_net", "tree"]
    found = []
    for fold in range(folds):
        train = rows.where(F.col("fold") != fold)
        stages = FE.fit_feature_stages(train, spec)
        features = stages.transform(train).select(spec.label, "scaled_features").persist()
        linear = MO.elastic_net(spec.label).fit(features).setPredictionCol("elastic_net")
        tree = MO.tree_regressor(spec.label, 5).fit(features).setPredictionCol("tree")
        mean = features.agg(F.avg(spec.label)).first()[0]
        features.unpersist()
        held_out = stages.transform(rows.where(F.col("fold") == fold)).withColumn("mean", F.lit(mean))
        guesses = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("guess")) for m in models]))
        scored = tree.transform(linear.transform(held_out)).select(spec.label, guesses.alias("g")).select(spec.label, "g.*")
        metrics = MO.regression_metrics(scored, "guess", spec.label, by=["model"])
        found += [(r["model"], fold, r["n"], r["rmse"], r["r2"]) for r in metrics.collect()]
    rows.unpersist()
    return spark.createDataFrame(found, "model string, fold int, n bigint, rmse double, r2 double")


# ---------------------------------------------------------------- metrics on fixed scores


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of last year's pay as a score for this year's high-pay label."""
    m = I.model_table(spark, root).where(F.col("salary_prev").isNotNull())
    return MO.auc_report(m, "salary_prev", "sal_high")


def linear_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised least-squares line of total pay on experience with RMSE and R2."""
    return MO.linear_fit_summary(I.model_table(spark, root), "experience", "total_comp")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R2, RMSE and MAE of last year's total pay as a predictor of this year's."""
    m = I.model_table(spark, root).where(F.col("total_comp_prev").isNotNull())
    return MO.regression_metrics(m, "total_comp_prev", "total_comp").select("n", "r2", "rmse", "mae")
