"""Column expressions shared by every job: symbol cleaning, UTC calendar
arithmetic, NaN handling and report number formatting.

Everything here returns a `pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from volscope.functions.symbols import clean_symbol, is_blank
from volscope.functions.timeutil import utc_date, utc_floor, day_start
from volscope.functions.numbers import nan_to_null, safe_ratio, fixed4, first5
from volscope.functions.moments import moment_aggs

__all__ = [
    "clean_symbol",
    "is_blank",
    "utc_date",
    "utc_floor",
    "day_start",
    "nan_to_null",
    "safe_ratio",
    "fixed4",
    "first5",
    "moment_aggs",
]
