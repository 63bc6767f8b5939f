"""Load-time reports give the same answer whatever the session time zone."""

import pytest

from frames import data_dir, normalized
from ledgerloom.plans import ledger_jobs

REPORTS = ["late_postings", "pnl_as_known_at", "restatement_diff", "duplicate_entries_report", "kpi_history"]


@pytest.mark.parametrize("name", REPORTS)
def test_same_result_in_any_session_time_zone(spark, name):
    folder = data_dir("odd")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(tuple(r) for r in getattr(ledger_jobs, name)(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = getattr(ledger_jobs, name)(spark, folder)
        # Compare timestamps as instants: render them in UTC before collecting.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        far = normalized(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert far == utc
