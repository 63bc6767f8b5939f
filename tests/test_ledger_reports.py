"""Each ledger report agrees with its SQL restatement, on regular and on odd data."""

import pytest

from frames import assert_same_rows, data_dir, duck_rows
from ledgerloom.plans import ledger_jobs, ledger_sql

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(ledger_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, size):
    folder = data_dir(size)
    cols, rows = duck_rows(folder, getattr(ledger_sql, name.upper() + "_SQL"))
    df = getattr(ledger_jobs, name)(spark, folder)
    assert_same_rows(df, cols, rows, f"{name}@{size}")
