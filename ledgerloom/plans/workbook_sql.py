"""The workbook reports restated as plain SQL, used to check the Spark jobs.

DuckDB dialect, over ``sheet_cells``, ``workbook_files`` and ``account_roles``
registered as views. Month labels go through ``strptime('%b/%y')`` (which
reads 69-99 as 19xx) behind the same label pattern; the unit fill-down is a
running maximum of unit rows joined back, not a ``last`` window.
"""

from __future__ import annotations

from ledgerloom.plans import ledger_sql

LABEL_DATE = (
    "CASE WHEN regexp_matches({t}, '^[A-Za-z]{{3}}/[0-9]{{2}}$') "
    "THEN CAST(try_strptime({t}, '%b/%y') AS DATE) END"
)

PLAIN_NUMBER = "regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$')"

AMOUNT = (
    "CASE WHEN " + PLAIN_NUMBER + " THEN TRY_CAST(round_even(TRY_CAST({t} AS DECIMAL(38,24)), 4) AS DECIMAL(18,4)) END"
)

ISSUES_CTE = """
hdr AS (
    SELECT workbook_id, row_idx, col_idx, text, """ + LABEL_DATE.format(t="text") + """ AS date
    FROM sheet_cells WHERE sheet = 'P&L' AND row_idx = 4 AND col_idx >= 3
),
issue_rows AS (
    SELECT workbook_id, 'P&L' AS sheet, row_idx, col_idx, 'bad_label' AS reason, text FROM hdr WHERE date IS NULL
    UNION ALL
    SELECT workbook_id, 'P&L', row_idx, col_idx, 'repeated_month', text FROM hdr h
    WHERE date IS NOT NULL AND EXISTS (
        SELECT 1 FROM hdr h2 WHERE h2.workbook_id = h.workbook_id AND h2.date = h.date AND h2.col_idx < h.col_idx)
    UNION ALL
    SELECT workbook_id, 'P&L', row_idx, col_idx, 'unnamed_column', text FROM (
        SELECT c.* FROM sheet_cells c
        WHERE c.sheet = 'P&L' AND c.row_idx > 4 AND c.col_idx >= 3
          AND NOT EXISTS (SELECT 1 FROM hdr h WHERE h.workbook_id = c.workbook_id AND h.col_idx = c.col_idx)
        QUALIFY row_number() OVER (PARTITION BY c.workbook_id, c.col_idx ORDER BY c.row_idx) = 1
    )
    UNION ALL
    SELECT c.workbook_id, 'Budget FY', c.row_idx, c.col_idx, 'budget_not_numeric', c.text FROM sheet_cells c
    WHERE c.sheet = 'Budget FY' AND c.row_idx > 3 AND c.text IS NOT NULL
      AND NOT """ + PLAIN_NUMBER.format(t="c.text") + """
      AND EXISTS (SELECT 1 FROM sheet_cells h WHERE h.workbook_id = c.workbook_id AND h.sheet = 'Budget FY'
                  AND h.row_idx = 3 AND h.col_idx = c.col_idx AND h.text = 'Full-Year Budget')
),
issues AS (
    SELECT i.workbook_id, w.entity, i.sheet, i.row_idx, i.col_idx, i.reason, i.text
    FROM issue_rows i JOIN workbook_files w ON i.workbook_id = w.workbook_id
)"""

GRID_CTE = """
body AS (
    SELECT * FROM sheet_cells WHERE sheet = 'P&L' AND row_idx > 4
      AND workbook_id NOT IN (SELECT workbook_id FROM issues WHERE sheet = 'P&L')
),
lines AS (
    SELECT workbook_id, row_idx, bool_or(col_idx = 1) AS has_unit,
        max(CASE WHEN col_idx = 1 THEN text END) AS unit_text, max(CASE WHEN col_idx = 2 THEN text END) AS account
    FROM body GROUP BY workbook_id, row_idx
),
filled AS (
    SELECT l.workbook_id, l.row_idx, u.unit_text AS business_unit, l.account
    FROM (SELECT *, max(CASE WHEN has_unit THEN row_idx END) OVER (
              PARTITION BY workbook_id ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unit_row
          FROM lines) l
    LEFT JOIN lines u ON u.workbook_id = l.workbook_id AND u.row_idx = l.unit_row
    WHERE l.account IS NOT NULL
),
grid AS (
    SELECT f.workbook_id, w.entity, f.row_idx, h.col_idx, h.date, f.business_unit, f.account, c.cell_type, c.text
    FROM filled f
    JOIN hdr h ON h.workbook_id = f.workbook_id
    JOIN workbook_files w ON w.workbook_id = f.workbook_id
    LEFT JOIN body c ON c.workbook_id = f.workbook_id AND c.row_idx = f.row_idx AND c.col_idx = h.col_idx
),
wb_actuals AS (
    SELECT workbook_id, entity, row_idx, date, business_unit, account,
        CASE WHEN cell_type = 'e' THEN CAST(0 AS DECIMAL(18,4))
             ELSE coalesce(""" + AMOUNT.format(t="text") + """, CAST(0 AS DECIMAL(18,4))) END AS value
    FROM grid
)"""

BUDGET_LOAD_CTE = """
bsheet AS (
    SELECT * FROM sheet_cells WHERE sheet = 'Budget FY'
      AND workbook_id NOT IN (SELECT workbook_id FROM issues WHERE reason = 'budget_not_numeric')
),
bhdr AS (
    SELECT workbook_id, min(CASE WHEN text = 'Business Unit' THEN col_idx END) AS ucol,
        min(CASE WHEN text = 'Account' THEN col_idx END) AS acol,
        min(CASE WHEN text = 'Full-Year Budget' THEN col_idx END) AS bcol
    FROM bsheet WHERE row_idx = 3 GROUP BY workbook_id
),
wb_budget AS (
    SELECT r.workbook_id, w.entity, r.row_idx, r.business_unit, r.account, """ + AMOUNT.format(t="r.btext") + """ AS budget
    FROM (
        SELECT b.workbook_id, b.row_idx,
            max(CASE WHEN b.col_idx = h.ucol THEN b.text END) AS business_unit,
            max(CASE WHEN b.col_idx = h.acol THEN b.text END) AS account,
            max(CASE WHEN b.col_idx = h.bcol THEN b.text END) AS btext
        FROM bsheet b LEFT JOIN bhdr h ON b.workbook_id = h.workbook_id
        WHERE b.row_idx > 3 GROUP BY b.workbook_id, b.row_idx
    ) r JOIN workbook_files w ON r.workbook_id = w.workbook_id
)"""

WB_KPI_CTE = """
valid AS (SELECT workbook_id FROM workbook_files WHERE workbook_id NOT IN (SELECT workbook_id FROM issues)),
wb_tagged AS (
    SELECT a.*, r.role FROM wb_actuals a LEFT JOIN account_roles r ON a.account = r.account
    WHERE a.workbook_id IN (SELECT workbook_id FROM valid)
),
wb_sums AS (
    SELECT workbook_id, entity, date,
        CAST(sum(CASE WHEN role = 'revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(CASE WHEN role = 'cogs' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
        CAST(sum(CASE WHEN role = 'opex' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS opex
    FROM wb_tagged GROUP BY workbook_id, entity, date
),
wb_pnl AS (
    SELECT workbook_id, entity, date, revenue, CAST(revenue - cogs - opex AS DECIMAL(38,4)) AS ebitda,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs - opex AS DOUBLE) / CAST(revenue AS DOUBLE) END
            AS ebitda_margin
    FROM wb_sums
),
wb_annual AS (
    SELECT b.workbook_id, sum(b.budget) AS revenue_budget
    FROM wb_budget b JOIN account_roles r ON b.account = r.account AND r.role = 'revenue'
    GROUP BY b.workbook_id
),
wb_base AS (
    SELECT p.*,
        lag(revenue, 1) OVER (PARTITION BY workbook_id ORDER BY date) AS prev1,
        lag(revenue, 12) OVER (PARTITION BY workbook_id ORDER BY date) AS prev12,
        sum(revenue) OVER ytd AS ytd_revenue, sum(ebitda) OVER ytd AS ytd_ebitda, count(*) OVER ytd AS n_ytd
    FROM wb_pnl p
    WINDOW ytd AS (PARTITION BY workbook_id, year(date) ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
wb_kpis AS (
    SELECT k.workbook_id, k.entity, k.date AS month, k.revenue, k.ebitda, k.gross_margin, k.ebitda_margin,
        CASE WHEN prev1 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prev1 AS DOUBLE) - 1.0 END AS rev_mom,
        CASE WHEN prev12 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prev12 AS DOUBLE) - 1.0 END AS rev_yoy,
        CAST(ytd_revenue AS DECIMAL(38,4)) AS ytd_revenue, CAST(ytd_ebitda AS DECIMAL(38,4)) AS ytd_ebitda,
        CASE WHEN CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * n_ytd / 12.0 <> 0
             THEN CAST(ytd_revenue AS DOUBLE) / (CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * n_ytd / 12.0) - 1.0
        END AS rev_vs_budget
    FROM wb_base k LEFT JOIN wb_annual a ON k.workbook_id = a.workbook_id
)"""

LATEST_CTE = """
latest AS (
    SELECT entity, workbook_id, uploaded_at, count(*) OVER (PARTITION BY entity) AS n_versions
    FROM workbook_files
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY uploaded_at DESC, workbook_id DESC) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


LATEST_WORKBOOK_PER_ENTITY_SQL = _with(LATEST_CTE) + """
SELECT entity, workbook_id, uploaded_at, n_versions FROM latest"""

WORKBOOK_VALIDATION_SQL = _with(ISSUES_CTE) + """
SELECT * FROM issues"""

WORKBOOK_ACTUALS_LOAD_SQL = _with(ISSUES_CTE, GRID_CTE) + """
SELECT * FROM wb_actuals"""

COERCED_AMOUNT_AUDIT_SQL = _with(ISSUES_CTE, GRID_CTE) + """
SELECT workbook_id, entity, row_idx, col_idx, date, business_unit, account, cell_type, text,
    CASE WHEN cell_type = 'e' THEN 'error' WHEN text IS NULL THEN 'no_value' ELSE 'text' END AS reason
FROM grid
WHERE cell_type IS NOT NULL AND (cell_type = 'e' OR text IS NULL OR NOT """ + PLAIN_NUMBER.format(t="text") + ")"

WORKBOOK_BUDGET_LOAD_SQL = _with(ISSUES_CTE, BUDGET_LOAD_CTE) + """
SELECT * FROM wb_budget"""

MONTH_LABEL_PARSE_SQL = """
SELECT text AS label, """ + LABEL_DATE.format(t="text") + """ AS month, count(DISTINCT workbook_id) AS n_workbooks
FROM sheet_cells WHERE sheet = 'P&L' AND row_idx = 4 AND col_idx >= 3 GROUP BY text"""

RAW_SHEET_VIEW_SQL = """
WITH pnl AS (SELECT * FROM sheet_cells WHERE sheet = 'P&L'),
rows AS (
    SELECT workbook_id, unnest(range(5, max(row_idx) + 1)) AS row_idx FROM pnl GROUP BY workbook_id
),
cols AS (
    SELECT workbook_id, list(col_idx ORDER BY col_idx) AS cols FROM pnl WHERE row_idx = 4 AND col_idx >= 3
    GROUP BY workbook_id
)
SELECT r.workbook_id, r.row_idx,
    (SELECT text FROM pnl c WHERE c.workbook_id = r.workbook_id AND c.row_idx = r.row_idx AND c.col_idx = 1)
        AS business_unit,
    (SELECT text FROM pnl c WHERE c.workbook_id = r.workbook_id AND c.row_idx = r.row_idx AND c.col_idx = 2)
        AS account,
    coalesce((SELECT list(c.text ORDER BY k.col_idx)
              FROM (SELECT unnest(h.cols) AS col_idx) k
              LEFT JOIN pnl c ON c.workbook_id = r.workbook_id AND c.row_idx = r.row_idx AND c.col_idx = k.col_idx),
             []) AS "values"
FROM rows r LEFT JOIN cols h ON r.workbook_id = h.workbook_id"""

WORKBOOK_KPI_HISTORY_SQL = _with(ISSUES_CTE, GRID_CTE, BUDGET_LOAD_CTE, WB_KPI_CTE) + """
SELECT * FROM wb_kpis"""

REPORT_BUNDLE_SQL = _with(ISSUES_CTE, GRID_CTE, BUDGET_LOAD_CTE, WB_KPI_CTE, LATEST_CTE) + """
SELECT entity, month, revenue, ebitda, gross_margin, ebitda_margin, rev_mom, rev_yoy, ytd_revenue, ytd_ebitda,
    rev_vs_budget
FROM wb_kpis WHERE workbook_id IN (SELECT workbook_id FROM latest)
QUALIFY month = max(month) OVER (PARTITION BY workbook_id)"""


def reconciliation_sql(ledger_pnl_ctes: str) -> str:
    """Current workbook against the ledger P&L (the ledger CTEs define ``pnl``)."""
    return _with(ISSUES_CTE, GRID_CTE, BUDGET_LOAD_CTE, WB_KPI_CTE, LATEST_CTE, ledger_pnl_ctes) + """
SELECT w.entity, w.date, w.revenue AS wb_revenue, l.revenue AS ledger_revenue,
    CAST(w.revenue - coalesce(l.revenue, 0) AS DECIMAL(38,4)) AS revenue_diff,
    w.ebitda AS wb_ebitda, l.ebitda AS ledger_ebitda,
    CAST(w.ebitda - coalesce(l.ebitda, 0) AS DECIMAL(38,4)) AS ebitda_diff
FROM wb_pnl w LEFT JOIN pnl l ON w.entity = l.entity AND w.date = l.date
WHERE w.workbook_id IN (SELECT workbook_id FROM latest) AND w.workbook_id IN (SELECT workbook_id FROM valid)"""


WORKBOOK_LEDGER_RECONCILIATION_SQL = reconciliation_sql(
    ",".join((ledger_sql.CURRENT_LEDGER_CTE, ledger_sql.ACTUALS_CTE, ledger_sql.PNL_CTE))
)

WORKBOOK_VERSION_DIFF_SQL = _with(ISSUES_CTE, GRID_CTE, BUDGET_LOAD_CTE, WB_KPI_CTE) + """,
pairs AS (
    SELECT entity, workbook_id,
        lag(workbook_id) OVER (PARTITION BY entity ORDER BY uploaded_at, workbook_id) AS prev_workbook_id
    FROM workbook_files WHERE workbook_id IN (SELECT workbook_id FROM valid)
)
SELECT a.entity, a.workbook_id, p.prev_workbook_id, a.date,
    b.revenue AS revenue_before, a.revenue AS revenue_after, b.ebitda AS ebitda_before, a.ebitda AS ebitda_after,
    CAST(a.revenue - b.revenue AS DECIMAL(38,4)) AS revenue_change,
    CAST(a.ebitda - b.ebitda AS DECIMAL(38,4)) AS ebitda_change
FROM wb_pnl a JOIN pairs p ON a.workbook_id = p.workbook_id
JOIN wb_pnl b ON b.workbook_id = p.prev_workbook_id AND b.date = a.date
WHERE a.revenue <> b.revenue OR a.ebitda <> b.ebitda"""

# The units and company figures of the current workbooks, under the names that the page query reads.
WORKBOOK_REPORT_PAGES_SQL = _with(
    ISSUES_CTE, GRID_CTE, BUDGET_LOAD_CTE, WB_KPI_CTE, LATEST_CTE,
    "tagged AS (SELECT * FROM wb_tagged WHERE workbook_id IN (SELECT workbook_id FROM latest))",
    "kpis AS (SELECT * FROM wb_kpis WHERE workbook_id IN (SELECT workbook_id FROM latest))",
    ledger_sql.PNL_CTE, ledger_sql.UNIT_CTE,
) + ledger_sql.REPORT_PAGES + """
QUALIFY k.month = max(k.month) OVER (PARTITION BY k.entity)"""

WORKBOOK_HISTORY_MERGE_SQL = _with(ISSUES_CTE, GRID_CTE) + """,
offered AS (
    SELECT DISTINCT a.entity, a.date, a.workbook_id, w.uploaded_at
    FROM wb_actuals a JOIN workbook_files w ON a.workbook_id = w.workbook_id
),
chosen AS (
    SELECT entity, date, workbook_id, count(*) OVER (PARTITION BY entity, date) AS n_workbooks FROM offered
    QUALIFY row_number() OVER (PARTITION BY entity, date ORDER BY uploaded_at DESC, workbook_id DESC) = 1
),
tagged AS (
    SELECT a.*, r.role FROM wb_actuals a
    JOIN chosen c ON a.workbook_id = c.workbook_id AND a.date = c.date LEFT JOIN account_roles r ON a.account = r.account
),""" + ledger_sql.PNL_CTE + """
SELECT p.entity, p.date AS month, c.workbook_id, c.n_workbooks, p.revenue, p.ebitda, p.gross_margin, p.ebitda_margin,
    CAST(p.revenue AS DOUBLE) / nullif(CAST(m.revenue AS DOUBLE), 0) - 1 AS rev_mom,
    CAST(p.revenue AS DOUBLE) / nullif(CAST(y.revenue AS DOUBLE), 0) - 1 AS rev_yoy,
    sum(p.revenue) OVER ytd AS ytd_revenue, sum(p.ebitda) OVER ytd AS ytd_ebitda
FROM pnl p JOIN chosen c ON c.entity = p.entity AND c.date = p.date
LEFT JOIN pnl m ON m.entity = p.entity AND m.date = p.date - INTERVAL 1 MONTH
LEFT JOIN pnl y ON y.entity = p.entity AND y.date = p.date - INTERVAL 1 YEAR
WINDOW ytd AS (PARTITION BY p.entity, year(p.date) ORDER BY p.date)"""
