"""Referrer segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.verdicts import (
    classified_referrals,
    is_invalid,
    is_successful,
)
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder, pin, pin_and_count

_RATE_COLUMNS = ("success_rate", "invalid_rate", "claim_rate")
_FEATURE_COLUMNS = ("referrals", *_RATE_COLUMNS)


def referrer_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 5,
    restarts: int = 2,
) -> DataFrame:
    """Cluster referrers by volume and by their success, invalid verdict and payment claim rates.

    The result is written to ``referrers``, and each segment's size and mean values to ``segments``.
    Referrers with identical features are collapsed into one weighted point, so k-means iterates
    over far fewer rows.
    """
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    events = (is_successful(), is_invalid(), F.isnotnull("transaction_id"))
    rates = (
        (F.count_if(event) / F.count("*")).alias(name)
        for name, event in zip(_RATE_COLUMNS, events)
    )
    referrers, referrer_count = pin_and_count(
        classified_referrals(tables)
        .groupBy("referrer_id")
        .agg(F.count("*").alias("referrals"), *rates)
    )
    if referrer_count:
        clustered = _cluster_referrers(referrers, segments, restarts)
    else:
        clustered = referrers.withColumn("segment", F.lit(0))

    folder = resolve_output_folder(spark, output, "referrer_segments")
    assignments = replace_table(clustered, f"{folder}/referrers")
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("referrers"),
        *(F.avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS),
    )
    replace_table(summary, f"{folder}/segments")
    return assignments


def _cluster_referrers(
    referrers: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    features = _standardize_features(referrers)
    # Sort so that a given seed picks the same initial centroids in every run.
    weighted = (
        referrers.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    points = pin(weighted.withColumn("features", features))
    # Unlike the default solver, the row solver handles having fewer points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
        solver="row",
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(referrers.withColumn("features", features)).drop(
        "features"
    )


def _standardize_features(referrers: DataFrame) -> Column:
    """Return a vector of z-scores for log volume and the rates, using 0 for constant features."""
    features = [F.ln("referrals"), *map(F.col, _RATE_COLUMNS)]
    stddevs = (F.when(F.max(col) > F.min(col), F.stddev_pop(col)) for col in features)
    stats = referrers.agg(
        *(F.struct(F.avg(col), sd) for col, sd in zip(features, stddevs))
    ).first()
    scaled = (
        (col - mean) / sd if sd else F.lit(0.0)
        for col, (mean, sd) in zip(features, stats)
    )
    return array_to_vector(F.array(*scaled))
