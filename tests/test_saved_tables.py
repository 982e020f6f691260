"""Jobs that leave tables behind for others."""

from __future__ import annotations

import pytest

from frames import assert_same, data_dir
from volscope.plans import jobs
from volscope.sources.sinks import newest_saved


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_tables_hold_what_the_jobs_found(spark, scale):
    base = data_dir(scale)
    bars = jobs.ingest_daily_bars(spark, base).toPandas()
    assert_same(newest_saved(spark, "clean_bars").toPandas(), bars)
    flagged = newest_saved(spark, "quarantine").toPandas()
    assert_same(flagged, jobs.quarantine_bad_bars(spark, base).toPandas())
    assert len(flagged)
    checked = jobs.request_validation(spark, base).toPandas()
    rejected = newest_saved(spark, "rejected_requests").toPandas()
    assert_same(rejected, checked[checked["status"] != "ok"])
    assert 0 < len(rejected) < len(checked)
    assert_same(jobs.clean_watchlists(spark, base).toPandas(), newest_saved(spark, "watchlist_members").toPandas())


def test_a_table_never_saved_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        newest_saved(spark, "no_such_table")
