"""Return bands derived from a risk profile.

Two families share one schema (symbol, k, label_pct, band_from, band_to) so a
caller can swap one for the other:

* `return_bands`: the dashboard's historical bands, from sigma - k*mean to
  sigma + k*mean. They are centred on the deviation and stepped by the mean,
  so they are not probability intervals, and their ends are not sorted
  (band_from > band_to when the mean is negative).
* `sigma_bands`: mean - k*sigma to mean + k*sigma, the intervals the labels
  describe under a normal law.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels (percent) printed next to the historical bands for k = 1, 2, 3.
BAND_LABELS = (68.3, 95.5, 99.3)
# Share of a normal law within k standard deviations of its mean, k = 1, 2, 3.
SIGMA_LABELS = (68.3, 95.4, 99.7)


def _steps(labels) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.lit(float(p)).alias("label_pct"))
            for k, p in zip((1, 2, 3), labels)
        ]
    )


def _bands(profile: DataFrame, labels, centre: str, step: str, keys) -> DataFrame:
    p = profile.where(F.col("mean_return").isNotNull() & F.col("stddev_return").isNotNull())
    rows = p.select(*keys, "mean_return", "stddev_return", F.inline(_steps(labels)))
    c, s, k = F.col(centre), F.col(step), F.col("k")
    return rows.select(
        *keys,
        "k",
        "label_pct",
        (c - k * s).alias("band_from"),
        (c + k * s).alias("band_to"),
    )


def return_bands(profile: DataFrame, keys=("symbol",)) -> DataFrame:
    """sigma -/+ k*mean for k = 1, 2, 3, labelled 68.3, 95.5, 99.3."""
    return _bands(profile, BAND_LABELS, "stddev_return", "mean_return", list(keys))


def sigma_bands(profile: DataFrame, keys=("symbol",)) -> DataFrame:
    """mean -/+ k*sigma for k = 1, 2, 3, labelled 68.3, 95.4, 99.7."""
    return _bands(profile, SIGMA_LABELS, "mean_return", "stddev_return", list(keys))


def chosen_sides(verdicts: DataFrame) -> DataFrame:
    """(request_id, side, symbol) of the symbols whose bands a verdict
    reports: the preferred one, or both on a tie (even the same symbol twice).
    """
    a = F.struct(F.lit(1).alias("side"), F.col("symbol_a").alias("symbol"))
    b = F.struct(F.lit(2).alias("side"), F.col("symbol_b").alias("symbol"))
    o = F.col("outcome")
    picked = (
        F.when(o == "first", F.array(a))
        .when(o == "second", F.array(b))
        .when(o == "tie", F.array(a, b))
    )
    return verdicts.where(picked.isNotNull()).select("request_id", F.inline(picked))


def preferred_bands(verdicts: DataFrame, bands: DataFrame) -> DataFrame:
    """The preferred symbol's three bands per request (side 1 or 2), or both
    symbols' bands on a tie; 'undefined' gives no rows."""
    return chosen_sides(verdicts).join(bands, "symbol").select(
        "request_id", "side", "symbol", "k", "label_pct", "band_from", "band_to"
    )


def band_coverage(returns: DataFrame) -> DataFrame:
    """Share of each symbol's returns inside each band, ends included, for
    both band families ('reference' and 'sigma').

    The mean and deviation come from a window over the symbol's returns, and
    the six inside-counts are conditional counts of one aggregate on the same
    partitioning: one shuffle, no join, no row multiplication.
    """
    from pyspark.sql import Window

    x = F.col("daily_return")
    w = Window.partitionBy("symbol")
    r = returns.where(x.isNotNull()).select(
        "symbol",
        "daily_return",
        F.avg(x).over(w).alias("mu"),
        F.stddev_samp(x).over(w).alias("sd"),
    )
    mu, sd = F.col("mu"), F.col("sd")
    families = [
        ("reference", BAND_LABELS, sd, mu),
        ("sigma", SIGMA_LABELS, mu, sd),
    ]
    counts, entries = [], []
    for kind, labels, centre, step in families:
        for k, label in zip((1, 2, 3), labels):
            a, b = centre - k * step, centre + k * step
            inside = (x >= F.least(a, b)) & (x <= F.greatest(a, b))
            name = f"in_{kind}_{k}"
            counts.append(F.count(F.when(inside, 1)).alias(name))
            entries.append(
                F.struct(
                    F.lit(kind).alias("kind"),
                    F.lit(k).alias("k"),
                    F.lit(float(label)).alias("label_pct"),
                    F.col(name).alias("n_inside"),
                )
            )
    g = r.groupBy("symbol").agg(
        F.count(x).alias("n_returns"),
        F.first(sd.isNotNull()).alias("has_band"),
        *counts,
    )
    rows = g.where(F.col("has_band")).select("symbol", "n_returns", F.inline(F.array(*entries)))
    return rows.select(
        "symbol",
        "kind",
        "k",
        "label_pct",
        "n_returns",
        (F.col("n_inside") / F.col("n_returns")).alias("share_inside"),
    )
