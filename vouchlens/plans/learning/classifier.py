"""Train, save and evaluate a binary referral classifier using a time-based split."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.filesystem import MODEL_ENTRIES_GLOB, check_safe_to_overwrite
from vouchlens.functions.times import midnight
from vouchlens.operators.frames import constant_frame, union_by_name
from vouchlens.sources.parquet import replace_table
from vouchlens.workspace import pin, pin_and_count

# Referrals before this date form the training set, and the rest form the test set.
TEST_START_DATE = date(2026, 1, 1)

_NUM_HASHED_FEATURES = 1 << 14
_NON_FEATURE_COLUMNS = ("referral_id", "label", "split")


def split_by_time(test_from: date) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled`` (null ``label``). Undated rows never train."""
    return (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("referral_at") < midnight(test_from), "train")
        .otherwise("test")
    )


def train_and_score(
    examples: DataFrame, score_col: str, folder: str, effect_size: float
) -> DataFrame:
    """Fit a logistic regression on the training set and return all probabilities as ``score_col``.

    ``examples`` must have ``referral_id``, ``label`` and ``split``; all other columns are features.
    Feature hashing handles null and unseen values without a vocabulary. ``effect_size`` is the
    expected change in log-odds per feature; it sets the L2 penalty to avoid overfitting rare values.

    Writes the ``model``, the ``scores`` from the reloaded model, and the test set metrics
    (``quality``) under ``folder``.
    """
    check_safe_to_overwrite(
        examples.sparkSession, f"{folder}/model", MODEL_ENTRIES_GLOB
    )
    is_train = F.col("split") == "train"
    examples, train_count = pin_and_count(examples, where=is_train)
    model = _fit(examples.filter(is_train), train_count, effect_size)
    model.write().overwrite().save(f"{folder}/model")

    predictions = PipelineModel.load(f"{folder}/model").transform(examples)
    probability = vector_to_array("probability")[1].alias(score_col)
    scores = replace_table(
        predictions.select(*_NON_FEATURE_COLUMNS, probability), f"{folder}/scores"
    )
    replace_table(
        _evaluate_scores(scores.filter("split = 'test'"), score_col),
        f"{folder}/quality",
    )
    return scores


def _fit(train: DataFrame, train_count: int, effect_size: float) -> PipelineModel:
    features = [name for name in train.columns if name not in _NON_FEATURE_COLUMNS]
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    # One featureless example per class keeps the coefficients finite when a class has no rows.
    prior = constant_frame(
        train.sparkSession, [(False,), (True,)], {"label": "boolean"}
    )
    # Collapse duplicate examples into weighted rows so each optimizer iteration scans less data.
    weighted = (
        union_by_name([train, prior])
        .groupBy(F.expr("double(label) AS label"), *features)
        .count()
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (effect_size**2 * (train_count + 2)),
        standardization=False,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(pin(weighted)))])


def _evaluate_scores(test: DataFrame, score_col: str) -> DataFrame:
    predictions = test.withColumn("target", F.col("label").cast("double"))
    row_count, positive_count, brier_score = predictions.agg(
        F.count("*"),
        F.count_if("label"),
        F.avg((F.col(score_col) - F.col("target")) ** 2),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="target"
    )
    roc_auc = (
        evaluator.evaluate(predictions) if 0 < positive_count < row_count else None
    )
    return constant_frame(
        test.sparkSession,
        [(row_count, positive_count, roc_auc, brier_score)],
        {
            "test_rows": "bigint",
            "positives": "bigint",
            "auc": "double",
            "brier_score": "double",
        },
    )
