"""SQL over named views, one-symbol price files, and saved results."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_same, data_dir, duck
from volscope.plans import jobs, sql
from volscope.plans.reference_sql import PROFILE
from volscope.sources.prices import load_symbol_files, normalize_bars, scan_prices


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extreme_returns(spark, scale):
    views = f"WITH {PROFILE}, bars AS (SELECT * FROM clean), returns AS (SELECT * FROM rets)"
    expected = duck(data_dir(scale)).execute(views + sql.EXTREME_RETURNS).df()
    assert_same(sql.sql_analysis(spark, data_dir(scale)).toPandas(), expected)


@pytest.mark.parametrize("last", ["", ",Ticker"])
def test_price_file_to_returns(spark, tmp_path, last):
    """Prices made up for the test; the columns aren't in their usual order."""
    days = ["2024-01-02,10,1.0,5", "2024-01-03,11,1.5,", "2024-01-04,12,oops,7", "2024-01-05,12,3.0,8"]
    lines = ["Date,Close,Adj Close,Volume" + last, *(d + (last and ", abc ") for d in days)]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    bars = normalize_bars(scan_prices(spark, str(tmp_path), "csv"), symbol=None if last else "ABC")
    sql.sql_views(bars)
    found = spark.sql("SELECT symbol, daily_return, volume FROM returns JOIN bars USING (symbol, bar_date) ORDER BY bar_date")
    assert [tuple(r) for r in found.collect()] == [("ABC", None, 5), ("ABC", 0.5, None), ("ABC", None, 7), ("ABC", None, 8)]


def test_results_are_replaced_as_a_whole(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = {r.table_name: r.n_rows for r in sql.publish_result_tables(spark, sf0001, root).collect()}
    before = sql.current_results(spark, root)
    again = {r.table_name: r.n_rows for r in sql.publish_result_tables(spark, sf0001, root).collect()}
    assert first == again and set(first) == set(sql.RESULTS) and first["returns"] == first["bars"] > 0
    now = sql.current_results(spark, root)
    assert now != before
    assert_same(spark.read.parquet(f"{now}/profile").toPandas(), jobs.risk_profile(spark, sf0001).toPandas())


def test_files_of_one_symbol_load_alike_in_any_layout(spark, tmp_path):
    """Made-up price files with odd names, column orders and values."""
    day = dt.date(2024, 1, 2)
    (tmp_path / "BRK.B.csv").write_text("Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1.5,,1,2,0.1,7\n2024-01-03,,,,,,\n")
    (tmp_path / "a%2Fb+c.csv").write_text('Volume,"Adj Close",Close,Date,Note,Ticker\n9,NaN,NaN,2024-01-02,"x,\ny",Other\n')
    (tmp_path / "none.csv").write_text("Date,Open,High,Low,Close,Adj Close,Volume\n")
    found = load_symbol_files(spark, str(tmp_path)).orderBy("symbol", "bar_date").collect()
    assert found[0][:2] == ("A/B+C", day)
    assert (found[0].close != found[0].close, found[0].adj_close, found[0].open, found[0].volume) == (True, None, None, 9)
    assert tuple(found[1]) == ("BRK.B", day, 1.5, None, 1.0, 2.0, 0.1, 7)
    assert tuple(found[2]) == ("BRK.B", dt.date(2024, 1, 3), None, None, None, None, None, None)
    assert len(found) == 3
