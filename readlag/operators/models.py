"""Baselines, forests, a text regressor and their error reports.

Errors are reported in days.  The text regressor is a linear model fitted
by full-batch Adam on ``0.5 * RMSE + 0.5 * MAE``: each epoch is one
distributed aggregate of the gradient over the training rows; only the
coefficient vector (one number per feature) lives on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.operators.ordering import with_global_index
from readlag.session import fresh_folder

DAY = 86400.0
HELD_OUT = ("validate", "test")


def error_metrics(df: DataFrame, label: str, prediction: str, by: list[str],
                  scale: float = DAY) -> DataFrame:
    """``n``, MAE and true RMSE of ``(prediction - label) / scale`` per group."""
    e = (F.col(prediction) - F.col(label)) / F.lit(scale)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae_days"),
                               F.sqrt(F.avg(e * e)).alias("rmse_days"))


def every_split(metrics: DataFrame, splits: tuple[str, ...]) -> DataFrame:
    """``metrics`` with a row for each of ``splits``; one without rows has ``n`` = 0 and null errors."""
    frame = metrics.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return frame.join(metrics, "split", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def train_mean(features: DataFrame, label: str = "time_to_start_seconds") -> float | None:
    return features.filter(F.col("split") == "train").agg(F.avg(label)).collect()[0][0]


def mean_baseline(features: DataFrame, label: str = "time_to_start_seconds",
                  splits: tuple[str, ...] = HELD_OUT) -> DataFrame:
    """Predict the mean training label for each held-out row."""
    mean = train_mean(features, label)
    held = features.filter(F.col("split").isin(list(splits)))
    scored = held.withColumn("prediction", F.lit(mean).cast("double"))
    metrics = every_split(error_metrics(scored, label, "prediction", ["split"]), splits)
    return metrics.select("split", "n", F.lit(mean).cast("double").alias("train_mean_seconds"), "mae_days", "rmse_days")


def blended(mae: F.Column, rmse: F.Column, alpha: float = 0.5) -> F.Column:
    return F.lit(alpha) * rmse + F.lit(1.0 - alpha) * mae


# --- forests ---------------------------------------------------------------

@dataclass
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    feature_subset: str = "all"


#: Bins of a feature, the number that Spark's trees use, and groups of rows that share all their bins.
BINS, GROUPS = 32, 4


def feature_bins(train: DataFrame, features: list[str]) -> tuple[list[Bucketizer], list[str]]:
    """Bins with about equally many rows for each of ``features`` with many values; returns also the columns to learn from.

    The largest value has a bin of its own, as a lone extreme would spoil the forecasts for all rows that share its bin.
    """
    values = train.agg(*(F.approx_count_distinct(c).alias(c) for c in features)).first()
    many = [c for c in features if values[c] > BINS]
    if not many:
        return [], features
    edges = train.approxQuantile(many, [k / BINS for k in range(1, BINS + 1)], 0.001)
    bins = Bucketizer(inputCols=many, outputCols=[f"{c}_bin" for c in many], splitsArray=[[-math.inf, *sorted(set(e)), math.inf] for e in edges])
    return [bins], [f"{c}_bin" if c in many else c for c in features]


def row_groups(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows added up to at most ``GROUPS`` for each combination of ``features``: the mean ``label`` and the number of ``rows``."""
    group = F.pmod(F.xxhash64(*rows.columns), F.lit(GROUPS)).alias("_group")
    return rows.groupBy(*features, group).agg(F.avg(label).alias(label), F.count("*").cast("double").alias("rows")).drop("_group")


def fit_forest(train: DataFrame, features: list[str], label: str = "time_to_start_seconds",
               settings: ForestSettings | None = None) -> PipelineModel:
    """Fit a forest on all rows of ``train``.

    Trees see only in which bin a feature lies, so rows with the same bins are
    added up first, and trees draw weighted groups.  Their number is bounded by
    the bins, however many rows there are.
    """
    s = settings or ForestSettings()
    train = train.select(label, *features)
    bins, inputs = feature_bins(train, features)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    # Spark marks bins as categories, which have no order; the sum with zero drops that mark.
    groups = row_groups(PipelineModel(bins).transform(train).select(label, *((F.col(c) + 0).alias(c) for c in inputs)), inputs, label)
    # Neighbours that are alike take the same paths through the trees, which is faster.
    groups = groups.repartition(train.sparkSession.sparkContext.defaultParallelism).sortWithinPartitions(*reversed(inputs))
    # Spark looks for the bins in maxBins**2 rows, which are more than there are groups, so it misses none.
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, weightCol="rows", numTrees=s.num_trees, maxDepth=s.max_depth,
                                   maxBins=1000, cacheNodeIds=True, seed=s.seed, featureSubsetStrategy=s.feature_subset)
    return PipelineModel([*bins, assembler, forest.fit(assembler.transform(groups))])


def forest_errors(features_df: DataFrame, features: list[str], splits: tuple[str, ...] = HELD_OUT,
                  settings: ForestSettings | None = None,
                  label: str = "time_to_start_seconds") -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the train split; return the model, held-out predictions and metrics.

    The metrics have a row for each of ``splits``; one without rows has ``n`` = 0 and null errors.
    """
    train = features_df.filter(F.col("split") == "train")
    model = fit_forest(train, features, label, settings)
    held = features_df.filter(F.col("split").isin(list(splits)))
    predictions = model.transform(held).select(*held.columns, "prediction")
    return model, predictions, every_split(error_metrics(predictions, label, "prediction", ["split"]), splits)


def yearly_backtest(rows: DataFrame, features: list[str], label: str = "time_to_start_seconds", settings: ForestSettings | None = None) -> DataFrame:
    """For each year, the errors of a forest that knew only the waits that had ended by new year, on the books shelved in that year.

    ``rows`` hold ``date_added``, ``started_at``, ``features`` and ``label``.
    Errors are null for a year without earlier waits; ``baseline_*`` are those of guessing the mean earlier wait.
    """
    years = [r[0] for r in rows.select(F.year("date_added").alias("year")).distinct().orderBy("year").collect()]
    found = []
    for year in years:
        train, test = rows.where(F.col("started_at") < f"{year:04}-01-01"), rows.where(F.year("date_added") == year)
        known, mean = train.agg(F.count("*"), F.avg(label)).first()
        guessed = test.withColumn("_guess", F.lit(mean).cast("double"))
        scored = fit_forest(train, features, label, settings).transform(guessed) if known else guessed.withColumn("prediction", F.lit(None).cast("double"))
        errors = [metric for name in ("prediction", "_guess") for metric in error_metrics(scored, label, name, []).select("n", "mae_days", "rmse_days").first()]
        found.append((year, known, *errors[:3], *errors[4:]))
    return rows.sparkSession.createDataFrame(found, "year int, n_train long, n_test long, mae_days double, rmse_days double, "
                                                    "baseline_mae_days double, baseline_rmse_days double")


# --- batches ---------------------------------------------------------------

BATCH_ORDER = ["user_id", "review_id", "book_id"]


def assign_batches(rows: DataFrame, size: int = 7000, mode: str = "ordered", seed: int = 0,
                   epoch: int = 0, extra_order: list[str] | None = None) -> DataFrame:
    """Add ``position`` (from 0) and ``batch_id = position // size``.

    Ordered mode sorts by the row keys; shuffle mode by a hash of
    (seed, epoch, keys), a permutation fixed by both.
    """
    order = BATCH_ORDER + list(extra_order or [])
    if mode == "shuffle":
        rows = rows.withColumn("_perm", F.xxhash64(F.lit(seed), F.lit(epoch), *order))
        order = ["_perm"] + order
    elif mode != "ordered":
        raise ValueError("mode must be 'ordered' or 'shuffle'")
    indexed = with_global_index(rows, order, "position")
    out = indexed.withColumn("batch_id", F.floor(F.col("position") / size).cast("bigint"))
    return out.drop("_perm")


def batch_mean_rmse(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Size-weighted mean of per-batch RMSE (never above the true RMSE) and the true RMSE."""
    e = (F.col(prediction) - F.col(label)) / F.lit(DAY)
    per = scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("nb"),
                                         F.sum(e * e).alias("sse"))
    return per.agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("nb").alias("n"),
        (F.sum(F.col("nb") * F.sqrt(F.col("sse") / F.col("nb"))) / F.sum("nb")).alias("batch_mean_rmse_days"),
        F.sqrt(F.sum("sse") / F.sum("nb")).alias("true_rmse_days")).select(
        F.col("n_batches").cast("bigint"), F.col("n").cast("bigint"),
        "batch_mean_rmse_days", "true_rmse_days")


# --- linear text regressor ---------------------------------------------------

@dataclass
class LinearFit:
    coefficients: np.ndarray   # one per feature
    intercept: float
    history: list[tuple[int, np.ndarray, float]]   # (epoch, coefficients, intercept)


def _dot(x: str, w: np.ndarray, b: float) -> F.Column:
    return sum((F.col(x)[i] * F.lit(float(w[i])) for i in range(len(w))), F.lit(float(b)))


def _partial_gradient(w: np.ndarray, b: float):
    """Per-partition sums for one epoch: rows, squared error, and the gradient
    parts of RMSE (sum of e * x) and MAE (sum of sign(e) * x), intercepts last."""

    def run(batches):
        sums = np.zeros(4 + 2 * len(w))
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(w))
                e = x @ w + b - batch.column("y").to_numpy(zero_copy_only=False)
                signs = np.sign(e)
                sums += np.concatenate([[len(e), e @ e], e @ x, [e.sum()], signs @ x, [signs.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    return run


def fit_blended_linear(train: DataFrame, x: str, y: str, dim: int, epochs: int = 100,
                       alpha: float = 0.5, lr: float = 1.0, seed: int = 0,
                       keep_every: int = 10) -> LinearFit:
    """Minimise ``alpha * RMSE + (1 - alpha) * MAE`` of ``w . x + b`` by Adam.

    The training rows are written once; each epoch is one distributed job in
    which every partition returns its partial sums.  Spark adds these up, so one
    number per sum reaches the driver, which takes the Adam step.
    """
    path = fresh_folder(train.sparkSession, "training-rows")
    train.select(F.col(x).cast("array<double>").alias("x"), F.col(y).cast("double").alias("y")).write.parquet(path)
    # Epochs are many small jobs of one shape, which need no adaptive planning; settings of a new session are its own.
    quick = train.sparkSession.newSession()
    quick.conf.set("spark.sql.adaptive.enabled", "false")
    quick.conf.set("spark.sql.shuffle.partitions", "1")
    flat = quick.read.parquet(path)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, 0.01, dim)
    b = float(flat.agg(F.avg("y")).collect()[0][0] or 0.0)
    m = np.zeros(dim + 1)
    v = np.zeros(dim + 1)
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    history = [(0, w.copy(), b)]
    schema = "sums array<double>"
    for epoch in range(1, epochs + 1):
        parts = flat.mapInArrow(_partial_gradient(w, b), schema).select(F.posexplode("sums").alias("place", "part"))
        n, sse, *sums = (total for _, total in sorted(parts.groupBy("place").agg(F.sum("part")).collect()))
        if not n:
            break
        gsum, asum = np.split(np.array(sums), 2)
        rmse = math.sqrt(sse / n) or 1e-12
        grad = alpha * gsum / (n * rmse) + (1 - alpha) * asum / n
        m = beta1 * m + (1 - beta1) * grad
        v = beta2 * v + (1 - beta2) * grad * grad
        mh = m / (1 - beta1 ** epoch)
        vh = v / (1 - beta2 ** epoch)
        step = lr * mh / (np.sqrt(vh) + eps)
        w = w - step[:dim]
        b = b - float(step[dim])
        if epoch % keep_every == 0 or epoch == epochs:
            history.append((epoch, w.copy(), b))
    return LinearFit(w, b, history)


def linear_predict(df: DataFrame, x: str, fit: LinearFit, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, _dot(x, fit.coefficients, fit.intercept))


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    rows = [(int(ep), [float(c) for c in w], float(b)) for ep, w, b in fit.history]
    return spark.createDataFrame(rows, "epoch int, coefficients array<double>, intercept double")


def learning_curve(examples: DataFrame, fit: LinearFit, x: str, y: str) -> DataFrame:
    """Train and validate MAE and RMSE (days) for every stored epoch, in one scoring pass.

    The stored coefficients (one vector per stored epoch) are literals of a
    single aggregate grouped by split, so the examples are read once.
    """
    spark = examples.sparkSession
    dim = len(fit.coefficients)
    flat = examples.filter(F.col("split").isin("train", "validate")).select(
        "split", F.col(y).alias("_y"), *[F.col(x)[i].alias(f"_x{i}") for i in range(dim)])
    errs = flat.select("split", *[
        (sum((F.col(f"_x{i}") * F.lit(float(w[i])) for i in range(dim)), F.lit(float(b)))
         - F.col("_y")).alias(f"e{epoch}") for epoch, w, b in fit.history])
    aggs = []
    for epoch, _, _ in fit.history:
        e = F.col(f"e{epoch}")
        aggs += [F.avg(F.abs(e)).alias(f"mae{epoch}"), F.sqrt(F.avg(e * e)).alias(f"rmse{epoch}")]
    rows = {r["split"]: r for r in errs.groupBy("split").agg(*aggs).collect()}
    out = []
    for epoch, _, _ in fit.history:
        vals = []
        for s in ("train", "validate"):
            r = rows.get(s)
            vals += [None if r is None else r[f"mae{epoch}"], None if r is None else r[f"rmse{epoch}"]]
        out.append((int(epoch), *vals))
    return spark.createDataFrame(out, "epoch int, train_mae_days double, train_rmse_days double, "
                                      "validate_mae_days double, validate_rmse_days double")
