"""The ledger stream keeps the batch P&L and KPIs while corrections, copies and late rows arrive."""

import datetime as dt
import os
from decimal import Decimal
from ledgerloom.config import AccountRoles
from ledgerloom.operators.pnl import pnl_by_month
from ledgerloom.sources.ledger import budget_current

UTC = dt.timezone.utc


def _t(y, m, d):
    return dt.datetime(y, m, d, tzinfo=UTC)


# Made-up deliveries, in arrival order, three files.
ARRIVALS = [
    [
        (1, "E", "U", "Revenue", dt.date(2020, 1, 10), Decimal("100"), None, _t(2020, 2, 2)),
        (2, "E", "U", "COGS", dt.date(2020, 1, 11), Decimal("40"), None, _t(2020, 2, 2)),
        (3, "E", None, "Revenue", dt.date(2020, 2, 3), None, "no amount", _t(2020, 3, 1)),
        (4, "F", "V", "Revenue", dt.date(2020, 2, 5), Decimal("10"), None, _t(2020, 3, 1)),
    ],
    [
        # An exact copy, a correction that moves posting 2 to February, and
        # a correction of posting 4 loaded 14 months after close.
        (1, "E", "U", "Revenue", dt.date(2020, 1, 10), Decimal("100"), None, _t(2020, 2, 2)),
        (2, "E", "U", "COGS", dt.date(2020, 2, 11), Decimal("45"), None, _t(2020, 3, 5)),
        (4, "F", "V", "Revenue", dt.date(2020, 2, 5), Decimal("12"), None, _t(2021, 4, 1)),
    ],
    [
        # An older version of posting 2 arriving late changes nothing.
        (2, "E", "U", "COGS", dt.date(2020, 1, 11), Decimal("39"), None, _t(2020, 2, 20)),
        (5, "E", "U", "G&A", dt.date(2020, 3, 1), Decimal("5"), None, _t(2020, 4, 2)),
    ],
]
BUDGETS = [[(1, "E", "U", "Revenue", Decimal("1200"), _t(2019, 12, 1))],
           [(2, "E", "U", "Revenue", Decimal("2400"), _t(2020, 6, 1))]]


def _sheet(book, months, revenue):
    rows = [(book, "P&L", 4, 1, "s", "Business Unit", None), (book, "P&L", 4, 2, "s", "Account", None)]
    rows += [(book, "P&L", 4, 3 + i, "s", m, None) for i, m in enumerate(months)]
    rows += [(book, "P&L", 5, 1, "s", "North", None), (book, "P&L", 5, 2, "s", "Revenue", None)]
    rows += [(book, "P&L", 5, 3 + i, "n", str(revenue), None) for i in range(len(months))]
    return rows


def test_upload_stream_replaces_and_ignores_older_arrivals(spark, scratch_dir):
    from ledgerloom.sources.tables import SHEET_CELLS, WORKBOOK_FILES
    from ledgerloom.streaming.workbooks import start_workbook_stream, stream_latest_kpis, stream_table

    # Made-up uploads: E gets a valid v1, then a newer v2 with a bad header,
    # then an older v0 arriving late; F has one valid upload.
    cells = spark.createDataFrame(
        _sheet(1, ["Jan/24", "Feb/24"], 100) + _sheet(2, ["Jan/24", "Total"], 120)
        + _sheet(3, ["Dec/23"], 90) + _sheet(4, ["Mar/24"], 50),
        SHEET_CELLS,
    )
    uploads = [
        [(1, "E", "e-v1.xlsx", _t(2024, 3, 1), 10, ["P&L"]), (4, "F", "f.xlsx", _t(2024, 4, 2), 10, ["P&L"])],
        [(2, "E", "e-v2.xlsx", _t(2024, 3, 9), 10, ["P&L"])],
        [(3, "E", "e-v0.xlsx", _t(2024, 1, 5), 10, ["P&L"])],
    ]
    src = os.path.join(scratch_dir, "uploads")
    for i, rows in enumerate(uploads):
        spark.createDataFrame(rows, WORKBOOK_FILES).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    out = os.path.join(scratch_dir, "reports")
    start_workbook_stream(spark, src + "/*", cells, AccountRoles(), out, buckets=4).awaitTermination()

    latest = {r.entity: r for r in stream_latest_kpis(spark, out).collect()}
    assert set(latest) == {"F"}
    assert latest["F"].revenue == Decimal("50")
    stored = lambda name: stream_table(
        spark, out, name, spark.read.parquet(os.path.join(out, name)).drop("_batch", "_bucket", "write").schema).collect()
    registry = {r.entity: r.workbook_id for r in stored("registry")}
    assert registry == {"E": 2, "F": 4}
    assert [(r.workbook_id, r.reason, r.text) for r in stored("quarantine")] == [(2, "bad_label", "Total")]
