"""Price-history files in a vendor layout.

A vendor export has one row per trading day with columns such as `Date`,
`Open`, `High`, `Low`, `Close`, `Adj Close` and `Volume`, and sometimes a
ticker column. `scan_prices` reads such files lazily (Parquet or CSV), and `normalize_bars` turns them into the typed
`daily_bars` layout that every other job consumes. `load_symbol_files` does both
for any number of files that hold one symbol each, whatever their columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.functions.numbers import nan_to_null
from volscope.functions.symbols import clean_symbol
from volscope.schemas import DAILY_BARS

# Column names of the common vendor export, mapped to ours.
VENDOR_COLUMNS = {
    "Ticker": "symbol",
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


def scan_prices(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read stored price histories.

    Parquet carries its own types. Columns of a CSV file are text and named by
    its header line, so their order doesn't matter; `normalize_bars` does the
    typing, and a malformed cell becomes NULL instead of failing the scan.
    Files read in one call must share one header.
    """
    if format == "csv":
        return spark.read.csv(path, header=True)
    return spark.read.format(format).load(path)


#: Columns of a text file that are read, more than any vendor delivers.
CELLS = 32


def load_symbol_files(spark: SparkSession, path: str, ticker: str = r"/([^/]+)\.csv[^/]*$") -> DataFrame:
    """Bars (the columns of `daily_bars` but loaded_at) of all comma-separated
    files below `path`, each with one symbol.

    The first group of `ticker`, a pattern for a file's path, is its symbol;
    there, characters that file names forbid are written as %2F and the like. A
    ticker column is ignored. Columns are matched by each file's own header line,
    so files may differ in their order and number. Empty fields become NULL.
    """
    names = [f"c{i}" for i in range(CELLS)]
    rows = spark.read.csv(
        path, schema=", ".join(f"{n} string" for n in names), multiLine=True, escape='"', recursiveFileLookup=True
    ).select(F.array(*names).alias("cells"), F.col("_metadata.file_path").alias("file"))
    needed = [theirs for theirs, ours in VENDOR_COLUMNS.items() if ours in ("bar_date", "adj_close")]
    is_header = F.forall(F.array(*map(F.lit, needed)), lambda n: F.coalesce(F.array_contains("cells", n), F.lit(False)))
    headers = rows.where(is_header).select("file", F.col("cells").alias("header"))

    def decoded(text: Column) -> Column:
        return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)

    cells = [
        F.get("cells", F.array_position("header", name).cast("int") - 1).alias(name)
        for name, ours in VENDOR_COLUMNS.items() if ours != "symbol"
    ]
    symbol = decoded(F.regexp_extract(decoded(F.col("file")), ticker, 1)).alias("Ticker")
    told = rows.where(~is_header).join(headers, "file").select(symbol, *cells)
    return normalize_bars(told).drop("loaded_at")


def normalize_bars(
    raw: DataFrame,
    columns: Mapping[str, str] | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Typed `daily_bars` rows from a vendor-layout frame.

    `columns` maps vendor names to ours (default: the common vendor export).
    `symbol` names the ticker of a one-symbol file that has no ticker column.
    Symbol, date and adjusted close are required; other missing columns become
    NULL. Cells are typed with `try_cast`, a NaN adjusted close becomes NULL, the
    ticker is cleaned, and rows without a usable symbol or date are dropped.
    """
    mapping = dict(columns or VENDOR_COLUMNS)
    have = {ours: theirs for theirs, ours in mapping.items() if theirs in raw.columns}
    if symbol is None and "symbol" not in have:
        raise ValueError("a ticker column or an explicit symbol is required")
    for needed in ("bar_date", "adj_close"):
        if needed not in have:
            raise ValueError(f"vendor data lacks a column for {needed}")

    out = []
    for field in DAILY_BARS.fields:
        name, dtype = field.name, field.dataType
        if name == "symbol":
            src = F.lit(symbol) if symbol is not None else F.col(f"`{have['symbol']}`")
            expr = clean_symbol(src.cast("string"))
        elif name in have:
            expr = F.col(f"`{have[name]}`")
            if dict(raw.dtypes)[have[name]] == "string":
                expr = F.expr(f"try_cast(`{have[name]}` AS {dtype.simpleString()})")
            else:
                expr = expr.cast(dtype)
            if name == "adj_close":
                expr = nan_to_null(expr)
        else:
            expr = F.lit(None).cast(dtype)
        out.append(expr.alias(name))
    bars = raw.select(*out)
    return bars.where((F.col("symbol") != "") & F.col("bar_date").isNotNull())
