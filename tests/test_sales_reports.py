"""Each sales report agrees with its SQL restatement, on regular and on odd data."""

import pytest

from frames import assert_same_rows, data_dir, duck_rows
from ledgerloom.plans import sales_jobs

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(sales_jobs) if n.endswith("_SQL"))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, size):
    folder = data_dir(size)
    cols, rows = duck_rows(folder, getattr(sales_jobs, name.upper() + "_SQL"))
    assert_same_rows(getattr(sales_jobs, name)(spark, folder), cols, rows, f"{name}@{size}")
