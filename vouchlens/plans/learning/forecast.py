"""Forecast daily referral volume per club, four weeks ahead.

Most clubs have too little data to estimate their own seasonality. A Poisson regression therefore
fits day-of-week effects and trend across all clubs, and is scaled by each club's recent share.
"""

from datetime import date
from statistics import NormalDist

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.plans.abuse.bursts import BASELINE_DAYS, daily_referrer_volume
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin, pin_and_count

_HALF_LIFE_DAYS = 56
# Days more than this many standard deviations above the club's median are down-weighted.
_SPIKE_THRESHOLD_STDDEVS = 3


def club_volume_forecast(
    spark: SparkSession,
    source: Source,
    cut: date = date(2026, 3, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each club's daily referrals from the cutoff date ``cut``, using only earlier data.

    The full history is used, with exponentially decaying weights. ``actual`` and ``baseline`` (the
    mean of the last four weeks) are included for comparison.
    """
    # The day column is an offset from the cutoff, so it is negative for historical rows.
    counts, history_count = pin_and_count(
        daily_referrer_volume(open_tables(spark, source))
        .groupBy("club", F.datediff("referral_date", F.lit(cut)).alias("day"))
        .agg(F.sum("referrals").alias("actual")),
        where=F.col("day") < 0,
    )
    day_range = F.sequence("first_day", F.lit(horizon_days - 1))
    daily = pin(
        counts.filter("day < 0")
        .groupBy("club")
        .agg(F.min("day").alias("first_day"))
        .select("club", F.explode(day_range).alias("day"))
        .join(counts, ["club", "day"], "left")
        .fillna({"actual": 0})
        .withColumn("regular", _dampen_spikes())
    )
    if history_count:
        # The network baseline has one row per day, so it is small enough to broadcast.
        daily = daily.join(F.broadcast(_network_baseline(daily)), "day")
    else:
        daily = daily.withColumn("expected", F.lit(1.0))

    club_share = _recency_weighted_sum("regular") / _recency_weighted_sum("expected")
    in_baseline = (F.col("day") >= -BASELINE_DAYS).cast("int")
    return (
        daily.withColumns(
            {
                "forecast_date": F.date_add(F.lit(cut), "day"),
                "baseline": _sum_before_cutoff(in_baseline * F.col("actual"))
                / BASELINE_DAYS,
                "forecast": club_share * F.col("expected"),
            }
        )
        .filter("day >= 0")
        .select("club", "forecast_date", "actual", "baseline", "forecast")
    )


def _network_baseline(daily: DataFrame) -> DataFrame:
    """Predict ``expected`` referrals across all clubs for each past and future ``day``."""
    weekday_dummies = (f"double(pmod(day, 7) = {weekday})" for weekday in range(7))
    # Bound the trend feature with tanh so that it cannot diverge over a long history.
    features = array_to_vector(
        F.expr(f"array(tanh(day / 365), {', '.join(weekday_dummies)})")
    )
    totals = pin(daily.groupBy("day").agg(F.sum("regular").alias("label"))).withColumns(
        {"features": features, "recency": _recency_weight()}
    )
    # Light regularization keeps a short history from producing a steep trend.
    regression = GeneralizedLinearRegression(
        family="poisson",
        weightCol="recency",
        predictionCol="expected",
        regParam=1e-3,
        tol=1e-3,
    )
    return (
        regression.fit(totals.filter("day < 0"))
        .transform(totals)
        .select("day", "expected")
    )


def _dampen_spikes() -> Column:
    """Shrink spikes in daily referrals towards the club's median, more so for larger outliers.

    A square root transform stabilizes the variance, giving Poisson counts a standard deviation of
    about 0.5. The median and standard deviation are robust estimates from the club's full history.
    """
    sqrt_count = F.sqrt("actual")
    frequency = F.when(F.col("day") < 0, F.ceil(1e9 * _recency_weight())).otherwise(0)
    quantiles = F.percentile(sqrt_count, [0.5, 0.9], frequency).over(
        Window.partitionBy("club")
    )
    stddev = F.greatest(
        (quantiles[1] - quantiles[0]) / NormalDist().inv_cdf(0.9), F.lit(0.5)
    )
    spike_ratio = (sqrt_count - quantiles[0]) / (_SPIKE_THRESHOLD_STDDEVS * stddev)
    weight = F.greatest(spike_ratio, F.lit(1.0)) ** -4
    return weight * F.col("actual") + (1 - weight) * quantiles[0] ** 2


def _recency_weight() -> Column:
    """Return an exponential decay weight: 1 at the cutoff, halved for each half-life before it."""
    return F.pow(2.0, F.col("day") / _HALF_LIFE_DAYS)


def _recency_weighted_sum(column: str) -> Column:
    return _sum_before_cutoff(_recency_weight() * F.col(column))


def _sum_before_cutoff(value: Column) -> Column:
    """Sum ``value`` per club over the days before the cutoff."""
    return F.sum(F.when(F.col("day") < 0, value)).over(Window.partitionBy("club"))
