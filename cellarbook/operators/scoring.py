"""Price z-scores over a whole table and the premium / ordinary split.

The whole-table mean and deviation are one partial-then-final aggregate whose
one-row result is broadcast back to every partition. An unpartitioned window
(``over ()``) would instead pull every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.keys import nan_to_null
from cellarbook.functions.money import rounded_total

PREMIUM = "premium"
ORDINARY = "ordinary"
# Scores above this are premium; exactly the threshold is ordinary.
THRESHOLD = 2.0
# Scores are rounded so that merge order of partial aggregates cannot move a
# score across the threshold.
SCORE_DIGITS = 9


def price_stats(df: DataFrame, column: str = "price", by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per ``by`` value: mean, sample standard deviation (divisor n - 1) and count of present values."""
    value = nan_to_null(column)
    return df.groupBy(*by).agg(
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_sd"),
        F.count(value).alias("_n"),
    )


def with_z_score(
    df: DataFrame, column: str = "price", out: str = "z_score", by: Sequence[str] = ()
) -> DataFrame:
    """Add (x - mean) / sd rounded to 9 decimals; null for a missing x, n < 2 or sd = 0.

    With ``by``, mean and deviation are those of the rows with the same ``by`` values.
    """
    stats = price_stats(df, column, by)
    value = nan_to_null(column)
    score = F.when(
        (F.col("_n") >= 2) & (F.col("_sd") != 0),
        F.round((value - F.col("_mean")) / F.col("_sd"), SCORE_DIGITS),
    )
    joined = df.join(stats, list(by)) if by else df.crossJoin(F.broadcast(stats))
    return joined.withColumn(out, score).drop("_mean", "_sd", "_n")


def premium(score: str = "z_score", threshold: float = THRESHOLD) -> Column:
    return F.col(score) > F.lit(threshold)


def ordinary(score: str = "z_score", threshold: float = THRESHOLD) -> Column:
    return F.col(score) <= F.lit(threshold)


def price_class(score: str = "z_score", threshold: float = THRESHOLD) -> Column:
    """'premium' above the threshold, 'ordinary' at or below it, null without a score."""
    return F.when(premium(score, threshold), F.lit(PREMIUM)).when(ordinary(score, threshold), F.lit(ORDINARY))


def classify(merged: DataFrame, threshold: float = THRESHOLD, by: Sequence[str] = ()) -> DataFrame:
    """Joined rows with z_score and price_class."""
    return with_z_score(merged, by=by).withColumn("price_class", price_class("z_score", threshold))


def threshold_split(scored: DataFrame, threshold: float = THRESHOLD, score: str = "z_score") -> DataFrame:
    """Rows with a score, labelled 'above' (strictly) or 'at_or_below' the threshold."""
    side = F.when(premium(score, threshold), F.lit("above")).when(ordinary(score, threshold), F.lit("at_or_below"))
    return scored.where(F.col(score).isNotNull()).select("product_id", "id_web", score, side.alias("side"))


def split(scored: DataFrame, threshold: float = THRESHOLD, score: str = "z_score") -> tuple[DataFrame, DataFrame]:
    """(rows above the threshold, rows at or below it); rows without a score are in neither."""
    return scored.where(premium(score, threshold)), scored.where(ordinary(score, threshold))


def class_summary(scored: DataFrame) -> DataFrame:
    """Per class (premium, ordinary, unscored): rows, revenue in cents, price range."""
    label = F.coalesce(F.col("price_class"), F.lit("unscored"))
    return scored.groupBy(label.alias("price_class")).agg(
        F.count(F.lit(1)).alias("rows"),
        rounded_total("chiffre_affaires").alias("revenue"),
        F.min(nan_to_null("price")).alias("min_price"),
        F.max(nan_to_null("price")).alias("max_price"),
    )
