"""Explicit schemas of the raw tables and of the main result tables.

Raw tables are always read with these schemas, never inferred: a vendor file
with a missing or retyped column fails loudly at the scan instead of silently
changing a result.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# --- raw inputs -------------------------------------------------------------

DAILY_BARS = _s(
    ("symbol", StringType()),
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("loaded_at", TimestampType()),
)

TRADE_TICKS = _s(
    ("tick_id", LongType()),
    ("symbol", StringType()),
    ("venue_code", StringType()),
    ("traded_at", TimestampType()),
    ("received_at", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("trade_cond", StringType()),
)

INSTRUMENTS = _s(
    ("symbol_id", LongType()),
    ("symbol", StringType()),
    ("issuer_name", StringType()),
    ("venue_code", StringType()),
    ("currency", StringType()),
    ("sector", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

VENUES = _s(
    ("venue_code", StringType()),
    ("venue_name", StringType()),
    ("country_code", StringType()),
    ("time_zone", StringType()),
    ("currency", StringType()),
    ("opens_at", StringType()),
    ("closes_at", StringType()),
)

COMPARE_REQUESTS = _s(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("user_id", LongType()),
    ("first_symbol", StringType()),
    ("second_symbol", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

WATCHLIST_ENTRIES = _s(
    ("list_id", LongType()),
    ("owner_id", LongType()),
    ("list_name", StringType()),
    ("symbol", StringType()),
    ("added_at", TimestampType()),
)

RAW_TABLES = {
    "daily_bars": DAILY_BARS,
    "trade_ticks": TRADE_TICKS,
    "instruments": INSTRUMENTS,
    "venues": VENUES,
    "compare_requests": COMPARE_REQUESTS,
    "watchlist_entries": WATCHLIST_ENTRIES,
}

# --- results ----------------------------------------------------------------

CLEAN_BARS = DAILY_BARS

RETURNS = _s(
    ("symbol", StringType()),
    ("bar_date", DateType()),
    ("row_num", IntegerType()),
    ("adj_close", DoubleType()),
    ("prev_close", DoubleType()),
    ("daily_return", DoubleType()),
)

PROFILE = _s(
    ("symbol", StringType()),
    ("n_returns", LongType()),
    ("mean_return", DoubleType()),
    ("var_return", DoubleType()),
    ("stddev_return", DoubleType()),
)

VERDICTS = _s(
    ("request_id", LongType()),
    ("symbol_a", StringType()),
    ("symbol_b", StringType()),
    ("stddev_a", DoubleType()),
    ("stddev_b", DoubleType()),
    ("outcome", StringType()),
    ("preferred", StringType()),
)

DEDUP_TICKS = _s(
    ("tick_id", LongType()),
    ("symbol", StringType()),
    ("venue_code", StringType()),
    ("traded_at", TimestampType()),
    ("received_at", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("trade_cond", StringType()),
    ("n_copies", LongType()),
)

TICK_DAILY_BARS = _s(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("n_trades", LongType()),
)

__all__ = [
    "BooleanType",
    "RAW_TABLES",
    "DAILY_BARS",
    "TRADE_TICKS",
    "INSTRUMENTS",
    "VENUES",
    "COMPARE_REQUESTS",
    "WATCHLIST_ENTRIES",
    "CLEAN_BARS",
    "RETURNS",
    "PROFILE",
    "VERDICTS",
    "DEDUP_TICKS",
    "TICK_DAILY_BARS",
]
