"""Classifier training and evaluation with a time-based holdout split."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncline.functions.times import timestamp_literal
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNT_KEY
from syncline.sources.tables import Workspace

MAX_TRAINING_ROWS = 1_000_000
HISTOGRAM_DIGITS = 4
PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class Target:
    """A prediction target, defined by its output name prefix and its label, score and feature columns."""

    name: str
    label: str
    score: str
    features: tuple[str, ...]


def train_and_score(
    workspace: Workspace,
    target: Target,
    examples: DataFrame,
    holdout_start: datetime,
    max_training_rows: int,
) -> DataFrame:
    """Fit a logistic regression on the examples before ``holdout_start`` and score the holdout set.

    Training sets larger than ``max_training_rows`` are downsampled to about that size by hashing ``fetch_id``.
    The model is saved under ``<name>_model`` and reloaded for scoring. Scores are written to
    ``<name>_scores``, and the evaluation metrics and model path to ``<name>_quality``.
    """
    label_col = target.label
    feature_cols = target.features
    feature_exprs = (F.col(name).cast("double") for name in feature_cols)
    is_holdout = (F.col("fetched_at") >= timestamp_literal(holdout_start)).alias(
        "held_out"
    )
    examples = staged(
        examples.select("fetch_id", *ACCOUNT_KEY, is_holdout, label_col, *feature_exprs)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")

    training = assembler.transform(
        _sample_training_rows(
            examples.filter("NOT held_out"), label_col, feature_cols, max_training_rows
        )
    )
    model_path = workspace.new_folder(f"{target.name}_model")
    LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(training).save(
        model_path
    )

    predictions = LogisticRegressionModel.load(model_path).transform(
        assembler.transform(examples.filter("held_out"))
    )
    score = vector_to_array(F.col("probability"))[1].alias(target.score)
    scores = workspace.write(
        f"{target.name}_scores",
        predictions.select("fetch_id", *ACCOUNT_KEY, label_col, score),
    )
    metrics = evaluate_scores(scores, label_col, target.score).withColumn(
        "model_path", F.lit(model_path)
    )
    workspace.write(f"{target.name}_quality", metrics)
    return scores


def evaluate_scores(scores: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the ROC AUC (null unless both classes are present) and the Brier score.

    Both are computed from a score histogram, so the unpartitioned window covers at most 10,001 rows.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("value")
    histogram = scores.groupBy(F.round(score_col, HISTOGRAM_DIGITS).alias("value")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
    n_examples = F.sum(positives + negatives)
    return histogram.withColumn("wins", positives * negatives_below).agg(
        F.coalesce(n_examples, F.lit(0)).alias("n_examples"),
        F.try_divide(F.sum(positives), n_examples).alias("positive_share"),
        F.try_divide(
            F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(
            F.sum(positives * (1 - score) ** 2 + negatives * score**2), n_examples
        ).alias("brier_score"),
    )


def _sample_training_rows(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to about ``max_rows`` examples into a single sorted partition, so training is reproducible.

    One pseudo-example per class is added with weight 0.5, so the fit is defined even if a class is missing.
    """
    sampled = examples.filter(
        F.pmod(F.xxhash64("fetch_id"), F.lit(max(examples.count(), 1))) < max_rows
    )
    training = sampled.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols),
        F.col("id").cast("double"),
        F.lit(PRIOR_WEIGHT),
    )
    return (
        training.union(pseudo_examples)
        .repartition(1)
        .sortWithinPartitions(training.columns)
    )
