"""Statements: the tidy ledger laid out the way people keep P&L sheets.

``wide_statement`` puts one line per entity, unit and account with one
amount per month; ``statement_export`` orders those lines into unit blocks as
in a hand-kept workbook; ``statement_cells`` writes that layout as sheet
cells, and ``statement_round_trip`` loads those cells back with the workbook
loader to prove the two directions agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.functions.months import label_slash, months_between_dates
from ledgerloom.sources import workbooks as wb
from ledgerloom.sources.store import materialize

SUM_TYPE = "decimal(38,4)"

STATEMENT_KEYS = ["entity", "business_unit", "account"]

# Texts of the sheet's banner and header rows.
BANNER_SUBTITLE = "Management P&L (USD '000)"
HEADER_UNIT = "Business Unit"
HEADER_ACCOUNT = "Account"


def _first_month(end: dt.date, n: int) -> dt.date:
    months = end.year * 12 + end.month - 1 - (n - 1)
    return dt.date(months // 12, months % 12 + 1, 1)


def statement_months(end: dt.date, n: int) -> tuple[dt.date, dt.date]:
    """First and last month of the ``n`` months ending at ``end``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    end = dt.date(end.year, end.month, 1)
    return _first_month(end, n), end


def _labels(start: dt.date, end: dt.date) -> Column:
    months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: label_slash(d))


def wide_statement(balances: DataFrame, end: dt.date, n: int = 24) -> DataFrame:
    """One line per entity, unit and account with an amount per month (NULL: no balance).

    A line's balances are gathered into a month -> amount map of at most
    ``n`` entries, so no group grows with the ledger.
    """
    start, last = statement_months(end, n)
    window = balances.where(F.col("date").between(F.lit(start), F.lit(last)))
    idx = months_between_dates(F.col("date"), F.lit(start))
    lines = window.groupBy(*STATEMENT_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct(idx.alias("k"), F.col("value").cast(SUM_TYPE).alias("v"))))
        .alias("_by_month")
    )
    slots = F.sequence(F.lit(0), F.lit(n - 1))
    return lines.select(
        *STATEMENT_KEYS,
        _labels(start, last).alias("labels"),
        F.transform(slots, lambda i: F.try_element_at(F.col("_by_month"), i)).alias("amounts"),
    )


def statement_export(wide: DataFrame, roles: AccountRoles) -> DataFrame:
    """Lines in hand-kept order: unit blocks (the NULL unit first, then by name), role
    accounts in statement order, then other accounts by name; the unit name on
    each block's first line only."""
    order = [
        F.col("business_unit").asc_nulls_first(),
        F.col("line_order").asc_nulls_last(),
        F.col("account").asc(),
    ]
    line_no = F.row_number().over(Window.partitionBy("entity").orderBy(*order))
    first_in_block = F.row_number().over(Window.partitionBy("entity", "business_unit").orderBy(*order[1:])) == 1
    return roles.tag(wide).select(
        "entity",
        line_no.alias("line_no"),
        F.when(first_in_block & F.col("business_unit").isNotNull(), F.col("business_unit")).alias("unit_label"),
        "business_unit",
        "account",
        "amounts",
    )


def _number_text(amount: Column) -> Column:
    """Shortest decimal text of an amount: 1234.5000 -> '1234.5', 12.0000 -> '12'."""
    text = amount.cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def _cell(row: Column, col: Column, text: Column, cell_type: str = "s") -> Column:
    return F.struct(
        row.cast("int").alias("row_idx"),
        col.cast("int").alias("col_idx"),
        F.lit(cell_type).alias("cell_type"),
        text.alias("text"),
    )


def statement_cells(export: DataFrame, end: dt.date, n: int = 24) -> DataFrame:
    """The exported lines as ``P&L`` sheet cells, one stand-in workbook per entity.

    Banner rows 1-2, header row 4 with the month labels, then one sheet row
    per line with a blank row after each unit block; NULL amounts are absent
    cells. The workbook id is a 64-bit hash of the entity.
    """
    start, last = statement_months(end, n)
    book = F.xxhash64(F.col("entity")).alias("workbook_id")
    fixed = F.array(
        _cell(F.lit(1), F.lit(1), F.col("entity")),
        _cell(F.lit(2), F.lit(1), F.lit(BANNER_SUBTITLE)),
        _cell(F.lit(4), F.lit(1), F.lit(HEADER_UNIT)),
        _cell(F.lit(4), F.lit(2), F.lit(HEADER_ACCOUNT)),
    )
    labels = F.transform(_labels(start, last), lambda lab, i: _cell(F.lit(4), i + 3, lab))
    heads = export.select("entity").distinct().select(book, F.explode(F.concat(fixed, labels)).alias("c"))

    block_no = F.dense_rank().over(Window.partitionBy("entity").orderBy(F.col("business_unit").asc_nulls_first()))
    row = F.col("_sheet_row")
    line_cells = F.array(
        F.when(F.col("unit_label").isNotNull(), _cell(row, F.lit(1), F.col("unit_label"))),
        _cell(row, F.lit(2), F.col("account")),
    )
    amount_cells = F.transform(
        "amounts", lambda a, i: F.when(a.isNotNull(), _cell(row, i + 3, _number_text(a), "n"))
    )
    body = (
        export.withColumn("_sheet_row", F.col("line_no") + F.lit(3) + block_no)
        .select(book, F.explode(F.concat(line_cells, amount_cells)).alias("c"))
        .where(F.col("c").isNotNull())
    )
    return heads.unionByName(body).select(
        "workbook_id",
        F.lit(wb.PNL_SHEET).alias("sheet"),
        "c.row_idx",
        "c.col_idx",
        "c.cell_type",
        "c.text",
        F.lit(None).cast("string").alias("formula"),
    )


def statement_round_trip(balances: DataFrame, roles: AccountRoles, end: dt.date, n: int = 24) -> DataFrame:
    """Export balances as statement sheets, load them back, and compare per line and month.

    ``expected`` is the exported amount (NULL as 0) and ``reloaded`` what the
    workbook loader reads from the written cells; ``equal`` should always be
    true. The statement and its sheet cells are checkpointed in the shared
    folder, like exported files, so each is computed once.
    """
    start, _ = statement_months(end, n)
    wide = materialize(wide_statement(balances, end, n))
    export = statement_export(wide, roles)
    # The written sheets are read several times by the loader; keep them.
    cells = materialize(statement_cells(export, end, n))
    books = export.select("entity").distinct().select(F.xxhash64("entity").alias("workbook_id"), "entity")
    loaded = wb.workbook_actuals_load(cells, books).select(
        F.col("entity").alias("_entity"),
        F.col("business_unit").alias("_unit"),
        F.col("account").alias("_account"),
        F.col("date").alias("_date"),
        F.col("value").cast(SUM_TYPE).alias("reloaded"),
    )
    expected = wide.select(
        *STATEMENT_KEYS,
        F.posexplode("amounts").alias("_i", "_amount"),
    ).select(
        *STATEMENT_KEYS,
        F.add_months(F.lit(start), F.col("_i")).alias("date"),
        F.coalesce(F.col("_amount"), F.lit(0).cast(SUM_TYPE)).alias("expected"),
    )
    cond = [
        expected["entity"] == loaded["_entity"],
        expected["business_unit"].eqNullSafe(loaded["_unit"]),
        expected["account"] == loaded["_account"],
        expected["date"] == loaded["_date"],
    ]
    joined = expected.join(loaded, cond, "left")
    return joined.select(
        *STATEMENT_KEYS,
        "date",
        "expected",
        "reloaded",
        F.coalesce(F.col("expected") == F.col("reloaded"), F.lit(False)).alias("equal"),
    )
