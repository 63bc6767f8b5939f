"""Hand-kept P&L workbooks, decoded to cells, into tidy actuals and budgets.

A workbook's ``P&L`` sheet has banner rows, a header row of month labels
(``Jan/24``) from column 3 on, unit blocks whose unit name appears only on
the block's first line, blank spacer rows, and amounts typed by hand. The
``Budget FY`` sheet holds one full-year amount per unit and account.

Cells arrive as a long table, one row per non-empty cell (see
:mod:`ledgerloom.sources.xlsx` for decoding the files themselves). Every
step here is keyed by ``workbook_id``, so workbooks are processed in parallel
and an entity with thousands of versions is spread over many tasks. Blank
cells are absent from the table, so actuals are built as account rows x
header columns and left-joined to the value cells: a blank amount is a zero,
as in the spreadsheet.

A workbook whose headers cannot be read is quarantined by
:func:`workbook_validation` instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import coerce_amount, is_plain_number, parse_amount
from ledgerloom.functions.months import parse_month_label

PNL_SHEET = "P&L"
BUDGET_SHEET = "Budget FY"
HEADER_ROW = 4
BUDGET_HEADER_ROW = 3
FIRST_MONTH_COL = 3
UNIT_COL = 1
ACCOUNT_COL = 2

# Header texts of the budget sheet's columns.
BUDGET_UNIT_HEADER = "Business Unit"
BUDGET_ACCOUNT_HEADER = "Account"
BUDGET_AMOUNT_HEADER = "Full-Year Budget"

def latest_workbook_per_entity(workbooks: DataFrame) -> DataFrame:
    """Each entity's current workbook: the newest upload (ties to the greater id)."""
    order = F.struct("uploaded_at", "workbook_id")
    return workbooks.groupBy("entity").agg(
        F.max_by("workbook_id", order).alias("workbook_id"),
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def _header_cells(cells: DataFrame) -> DataFrame:
    return cells.where(
        (F.col("sheet") == PNL_SHEET) & (F.col("row_idx") == HEADER_ROW) & (F.col("col_idx") >= FIRST_MONTH_COL)
    ).select("workbook_id", "row_idx", "col_idx", "text", parse_month_label(F.col("text")).alias("date"))


def workbook_validation(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Every cell that makes a workbook unloadable, with the reason.

    ``bad_label``: a P&L header that is not a month label; ``repeated_month``:
    a header naming the same month as one further left; ``unnamed_column``:
    the first value cell in a column with no header; ``budget_not_numeric``: a
    full-year budget that is not a plain number. A workbook with no row here
    is valid. This is the quarantine table: loaders skip what it lists.
    """
    is_pnl = (F.col("sheet") == PNL_SHEET) & (F.col("row_idx") >= HEADER_ROW) & (F.col("col_idx") >= FIRST_MONTH_COL)
    is_budget = (F.col("sheet") == BUDGET_SHEET) & (F.col("row_idx") >= BUDGET_HEADER_ROW)
    header_row = F.when(F.col("sheet") == PNL_SHEET, HEADER_ROW).otherwise(BUDGET_HEADER_ROW)
    not_a_number = (F.col("sheet") == BUDGET_SHEET) & F.col("text").isNotNull() & ~is_plain_number(F.col("text"))
    below, cell = F.col("row_idx") > header_row, F.struct("row_idx", "text")
    # One row per column of a sheet says all there is to check, so the cells are read once.
    columns = cells.where(is_pnl | is_budget).groupBy("workbook_id", "sheet", "col_idx").agg(
        F.max(F.when(F.col("row_idx") == header_row, cell)).alias("_header"),
        F.min(F.when(below & (F.col("sheet") == PNL_SHEET), cell)).alias("_first"),
        F.collect_list(F.when(below & not_a_number, cell)).alias("_texts"),
    )
    month = F.when(F.col("sheet") == PNL_SHEET, parse_month_label(F.col("_header.text")))
    columns = columns.withColumn("_month", month)
    use = F.row_number().over(Window.partitionBy("workbook_id", "sheet", "_month").orderBy("col_idx"))

    def found(reason: str, at: Column) -> Column:
        return F.struct(at["row_idx"].alias("row_idx"), at["text"].alias("text"), F.lit(reason).alias("reason"))

    header = F.col("_header")
    pnl_issue = (
        F.when(header.isNull(), F.when(F.col("_first").isNotNull(), F.array(found("unnamed_column", F.col("_first")))))
        .when(F.col("_month").isNull(), F.array(found("bad_label", header)))
        .when(F.col("_use") > 1, F.array(found("repeated_month", header)))
    )
    budget_issues = F.when(header["text"] == BUDGET_AMOUNT_HEADER,
                           F.transform("_texts", lambda at: found("budget_not_numeric", at)))
    issues = columns.withColumn("_use", use).select(
        "workbook_id", "sheet", "col_idx",
        F.inline(F.when(F.col("sheet") == PNL_SHEET, pnl_issue).otherwise(budget_issues)))
    return issues.join(workbooks.select("workbook_id", "entity"), "workbook_id").select(
        "workbook_id", "entity", "sheet", "row_idx", "col_idx", "reason", "text"
    )


def _pnl_grid(cells: DataFrame, workbooks: DataFrame, issues: DataFrame) -> DataFrame:
    """Account rows x header months of loadable workbooks, with the value cell if any."""
    quarantined = issues.where(F.col("sheet") == PNL_SHEET).select("workbook_id")
    pnl = cells.where(F.col("sheet") == PNL_SHEET).join(quarantined, "workbook_id", "left_anti")
    body = pnl.where(F.col("row_idx") > HEADER_ROW)

    def cell_at(col_idx: int):
        return F.max(F.when(F.col("col_idx") == col_idx, F.struct(F.col("text").alias("text"))))

    lines = body.groupBy("workbook_id", "row_idx").agg(
        cell_at(UNIT_COL).alias("_unit"), cell_at(ACCOUNT_COL).alias("_account")
    )
    # The unit is that of the nearest line at or above with a unit cell:
    # a fill-down within one workbook's sheet, in sheet row order.
    down = Window.partitionBy("workbook_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    filled = lines.withColumn("_unit", F.last("_unit", ignorenulls=True).over(down))
    accounts = filled.where(F.col("_account.text").isNotNull()).select(
        "workbook_id", "row_idx", F.col("_unit.text").alias("business_unit"), F.col("_account.text").alias("account")
    )
    months = _header_cells(pnl).select("workbook_id", F.col("col_idx").alias("_col"), "date")
    values = body.where(F.col("col_idx") >= FIRST_MONTH_COL).select(
        "workbook_id", "row_idx", F.col("col_idx").alias("_col"), "cell_type", "text"
    )
    grid = accounts.join(months, "workbook_id").join(values, ["workbook_id", "row_idx", "_col"], "left")
    return grid.join(workbooks.select("workbook_id", "entity"), "workbook_id").withColumnRenamed("_col", "col_idx")


def _cell_value(cell_type, text):
    return F.when(cell_type == "e", F.lit(0).cast("decimal(18,4)")).otherwise(coerce_amount(text))


def workbook_actuals_load(cells: DataFrame, workbooks: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """Tidy actuals of each loadable workbook: one row per account row and month column.

    Units are filled down; rows with no account are dropped even if they hold
    numbers; repeated account rows stay separate; a blank or non-numeric
    amount is 0 (see :func:`coerced_amount_audit`).
    """
    issues = workbook_validation(cells, workbooks) if issues is None else issues
    grid = _pnl_grid(cells, workbooks, issues)
    return grid.select(
        "workbook_id",
        "entity",
        "row_idx",
        "date",
        "business_unit",
        "account",
        _cell_value(F.col("cell_type"), F.col("text")).alias("value"),
    )


def coerced_amount_audit(cells: DataFrame, workbooks: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """Amount cells that exist but were counted as zero without being a number."""
    issues = workbook_validation(cells, workbooks) if issues is None else issues
    grid = _pnl_grid(cells, workbooks, issues).where(F.col("cell_type").isNotNull())
    reason = (
        F.when(F.col("cell_type") == "e", F.lit("error"))
        .when(F.col("text").isNull(), F.lit("no_value"))
        .otherwise(F.lit("text"))
    )
    flagged = grid.where((F.col("cell_type") == "e") | ~is_plain_number(F.col("text")))
    return flagged.select(
        "workbook_id", "entity", "row_idx", "col_idx", "date", "business_unit", "account", "cell_type", "text",
        reason.alias("reason"),
    )


def workbook_budget_load(cells: DataFrame, workbooks: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """Budget rows of each workbook's ``Budget FY`` sheet.

    Columns are found by their header text in row 3; other columns (notes)
    are dropped. Every row below the header with any cell gives a row; there
    is no filling down and no row filter. A workbook with a non-numeric budget
    is quarantined and gives no rows.
    """
    issues = workbook_validation(cells, workbooks) if issues is None else issues
    failed = issues.where(F.col("reason") == "budget_not_numeric").select("workbook_id")
    sheet = cells.where(F.col("sheet") == BUDGET_SHEET).join(failed, "workbook_id", "left_anti")

    def header_col(text: str):
        return F.min(F.when(F.col("text") == text, F.col("col_idx")))

    header = sheet.where(F.col("row_idx") == BUDGET_HEADER_ROW).groupBy("workbook_id").agg(
        header_col(BUDGET_UNIT_HEADER).alias("_unit_col"),
        header_col(BUDGET_ACCOUNT_HEADER).alias("_account_col"),
        header_col(BUDGET_AMOUNT_HEADER).alias("_budget_col"),
    )

    def text_in(col_name: str):
        return F.max(F.when(F.col("col_idx") == F.col(col_name), F.col("text")))

    rows = (
        sheet.where(F.col("row_idx") > BUDGET_HEADER_ROW)
        .join(header, "workbook_id", "left")
        .groupBy("workbook_id", "row_idx")
        .agg(
            text_in("_unit_col").alias("business_unit"),
            text_in("_account_col").alias("account"),
            text_in("_budget_col").alias("_budget_text"),
        )
    )
    return rows.join(workbooks.select("workbook_id", "entity"), "workbook_id").select(
        "workbook_id", "entity", "row_idx", "business_unit", "account",
        parse_amount(F.col("_budget_text")).alias("budget"),
    )


def raw_sheet_view(cells: DataFrame) -> DataFrame:
    """Each workbook's P&L sheet below the header, as typed, blank rows included.

    ``values`` holds the text under each header cell (column 3 on), in column
    order. The cells of one sheet row are gathered into a map; its size is
    bounded by the sheet's width.
    """
    pnl = cells.where(F.col("sheet") == PNL_SHEET)
    last_row = pnl.groupBy("workbook_id").agg(F.max("row_idx").alias("_last"))
    rows = last_row.where(F.col("_last") > HEADER_ROW).select(
        "workbook_id", F.explode(F.sequence(F.lit(HEADER_ROW + 1), F.col("_last"))).alias("row_idx")
    )
    header_cols = (
        pnl.where((F.col("row_idx") == HEADER_ROW) & (F.col("col_idx") >= FIRST_MONTH_COL))
        .groupBy("workbook_id")
        .agg(F.sort_array(F.collect_list("col_idx")).alias("_cols"))
    )
    row_cells = (
        pnl.where(F.col("row_idx") > HEADER_ROW)
        .groupBy("workbook_id", "row_idx")
        .agg(F.map_from_entries(F.collect_list(F.struct("col_idx", "text"))).alias("_cells"))
    )
    joined = rows.join(row_cells, ["workbook_id", "row_idx"], "left").join(header_cols, "workbook_id", "left")
    cols = F.coalesce(F.col("_cols"), F.array().cast("array<int>"))
    return joined.select(
        "workbook_id",
        "row_idx",
        F.try_element_at("_cells", F.lit(UNIT_COL)).alias("business_unit"),
        F.try_element_at("_cells", F.lit(ACCOUNT_COL)).alias("account"),
        F.transform(cols, lambda c: F.try_element_at(F.col("_cells"), c)).alias("values"),
    )


def month_label_parse(cells: DataFrame) -> DataFrame:
    """Every distinct P&L header label, the month it names (NULL: unreadable) and its use."""
    return (
        _header_cells(cells)
        .groupBy(F.col("text").alias("label"))
        .agg(F.count_distinct("workbook_id").alias("n_workbooks"))
        .select("label", parse_month_label(F.col("label")).alias("month"), "n_workbooks")
    )


def valid_workbooks(workbooks: DataFrame, issues: DataFrame) -> DataFrame:
    """Workbooks with no validation issue at all."""
    return workbooks.join(issues.select("workbook_id"), "workbook_id", "left_anti")


def current_workbook_cells(cells: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells and manifest rows of each entity's current workbook only.

    Cutting the cells to the current versions first keeps every later step
    proportional to one workbook per entity, not to the upload history.
    """
    latest = latest_workbook_per_entity(workbooks).select("workbook_id")
    return (
        cells.join(latest, "workbook_id", "left_semi"),
        workbooks.join(latest, "workbook_id", "left_semi"),
    )


def cells_from_wide(wide: DataFrame, row_col: str = "row_idx", book_col: str = "workbook_id",
                    unit_col: str = BUDGET_UNIT_HEADER, account_col: str = BUDGET_ACCOUNT_HEADER) -> DataFrame:
    """A wide P&L table (one column per month label) as ``P&L`` sheet cells.

    ``wide`` has a workbook id column, a sheet row column, the unit and
    account columns and one string column per month label, in sheet order.
    The column names become the header row; NULLs are blank cells. The cells
    then load with :func:`workbook_actuals_load` like any decoded workbook,
    so wide tables get the same validation, fill-down and coercion.
    """
    value_cols = [c for c in wide.columns if c not in (row_col, book_col)]
    ordered = [unit_col, account_col] + [c for c in value_cols if c not in (unit_col, account_col)]
    position = {name: i + 1 for i, name in enumerate(ordered)}
    books = wide.select(book_col).distinct()
    header = books.select(
        F.col(book_col).alias("workbook_id"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("col_idx"), F.lit(name).alias("text"))
                          for name, i in position.items()])),
    ).withColumn("row_idx", F.lit(HEADER_ROW))
    body = (
        wide.select(F.col(book_col).alias("workbook_id"), F.col(row_col).cast("int").alias("row_idx"),
                    *[F.col(f"`{c}`").cast("string").alias(c) for c in ordered])
        .unpivot(["workbook_id", "row_idx"], ordered, "_column", "text")
        .where(F.col("text").isNotNull())
    )
    col_idx = F.coalesce(*[F.when(F.col("_column") == F.lit(n), F.lit(i)) for n, i in position.items()])
    body = body.select("workbook_id", "row_idx", col_idx.alias("col_idx"), "text")
    return header.unionByName(body).select(
        "workbook_id",
        F.lit(PNL_SHEET).alias("sheet"),
        F.col("row_idx").cast("int").alias("row_idx"),
        F.col("col_idx").cast("int").alias("col_idx"),
        F.lit("s").alias("cell_type"),
        "text",
        F.lit(None).cast("string").alias("formula"),
    )
