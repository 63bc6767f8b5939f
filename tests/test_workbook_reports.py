"""Each workbook report agrees with its SQL restatement, on regular and on odd data."""

import pytest

from frames import assert_same_rows, data_dir, duck_rows
from ledgerloom.plans import workbook_jobs, workbook_sql

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(workbook_sql) if n.endswith("_SQL") and n.isupper())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, size):
    folder = data_dir(size)
    cols, rows = duck_rows(folder, getattr(workbook_sql, name.upper() + "_SQL"))
    df = getattr(workbook_jobs, name)(spark, folder)
    assert_same_rows(df, cols, rows, f"{name}@{size}")
