"""Command line: which of two tickers was less volatile?

    python -m volscope.plans.cli FIRST SECOND --data WAREHOUSE_DIR \
        [--start 2001-01-01] [--end YYYY-MM-DD] [--out VERDICT_PATH]

Prints the console report (the verdict, then the preferred stock's three
bands, or both stocks' bands on a tie) and, with --out, writes the one-row
verdict table as Parquet. At most nine report lines reach the Spark driver.
"""

from __future__ import annotations

import argparse

from volscope.operators import report as R
from volscope.plans.jobs import DEFAULT_START, two_symbol_frame
from volscope.sources.sinks import write_results


def build(spark, data: str, first: str, second: str, start=DEFAULT_START, end=None):
    """(verdict row, report lines) for one pair of tickers."""
    _, _, frame = two_symbol_frame(spark, data, first, second, start, end)
    verdict = frame.select("symbol_a", "symbol_b", "stddev_a", "stddev_b", "outcome", "preferred")
    lines = R.verdict_report(frame)
    return verdict, lines.orderBy("line_no").select("text")


def main(argv=None) -> None:
    from pyspark.sql import SparkSession

    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("first")
    ap.add_argument("second")
    ap.add_argument("--data", required=True, help="folder holding daily_bars.parquet")
    ap.add_argument("--start", default=DEFAULT_START)
    ap.add_argument("--end", default=None, help="exclusive; default today's UTC date")
    ap.add_argument("--out", default=None, help="where to write the verdict row")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("volscope-compare").getOrCreate()
    verdict, lines = build(spark, args.data, args.first, args.second, args.start, args.end)
    for row in lines.collect():
        print(row.text)
    if args.out:
        write_results(verdict, args.out)


if __name__ == "__main__":
    main()
