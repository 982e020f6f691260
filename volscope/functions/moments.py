"""The four return statistics as one aggregate list.

They are always computed together in one `agg`, so Spark evaluates them in a
single pass with a partial (map-side) aggregation. The built-in central-moment
aggregates are used rather than a sum of squares, which loses precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_aggs(col: str = "daily_return") -> list[Column]:
    """n_returns, mean_return, var_return and stddev_return of a column.

    NULL values are ignored; with no value the mean is NULL, and with fewer
    than two the sample variance and deviation are NULL.
    """
    c = F.col(col)
    return [
        F.count(c).alias("n_returns"),
        F.avg(c).alias("mean_return"),
        F.var_samp(c).alias("var_return"),
        F.stddev_samp(c).alias("stddev_return"),
    ]
