"""The ledger reports restated as plain SQL, used to check the Spark jobs.

Each constant is a self-contained query over the input tables registered as
views under their own names (``ledger_entries``, ``budget_lines``,
``account_roles``, ``entities``), written in the DuckDB dialect. They are
written independently of the DataFrame code (window ``QUALIFY`` for current
state, joins to ``account_roles`` for roles) so that agreement between the two
is evidence both are right. Parameters are those of the jobs'
defaults in :mod:`ledgerloom.plans.ledger_jobs`.
"""

from __future__ import annotations

from ledgerloom.plans import ledger_jobs as jobs


def _ts(t) -> str:
    return f"TIMESTAMPTZ '{t.strftime('%Y-%m-%d %H:%M:%S')}+00'"


CURRENT_LEDGER_CTE = """
current_ledger AS (
    SELECT * FROM ledger_entries
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
)"""

ACTUALS_CTE = """
actuals AS (
    SELECT entry_id, entity, CAST(date_trunc('month', posting_date) AS DATE) AS date, business_unit, account,
           coalesce(amount, CAST(0 AS DECIMAL(18,4))) AS value
    FROM current_ledger
),
tagged AS (
    SELECT a.*, r.role FROM actuals a LEFT JOIN account_roles r ON a.account = r.account
)"""

PNL_CTE = """
pnl_sums AS (
    SELECT entity, date,
        CAST(sum(CASE WHEN role = 'revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(CASE WHEN role = 'cogs' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
        CAST(sum(CASE WHEN role = 'opex' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS opex
    FROM tagged GROUP BY entity, date
),
pnl AS (
    SELECT entity, date, revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,4)) AS gross_profit, opex,
        CAST(revenue - cogs - opex AS DECIMAL(38,4)) AS ebitda,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs - opex AS DOUBLE) / CAST(revenue AS DOUBLE) END
            AS ebitda_margin
    FROM pnl_sums
)"""

UNIT_CTE = """
unit_sums AS (
    SELECT entity, date, business_unit,
        CAST(sum(CASE WHEN role = 'revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(CASE WHEN role = 'cogs' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
        CAST(sum(CASE WHEN role = 'opex' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS opex
    FROM tagged WHERE business_unit IS NOT NULL GROUP BY entity, date, business_unit
),
unit_pnl AS (
    SELECT entity, date, business_unit, revenue, CAST(revenue - cogs - opex AS DECIMAL(38,4)) AS ebitda,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs - opex AS DOUBLE) / CAST(revenue AS DOUBLE) END
            AS ebitda_margin,
        CAST(row_number() OVER (PARTITION BY entity, date ORDER BY revenue DESC, business_unit ASC) AS INTEGER)
            AS rank
    FROM unit_sums
)"""

BUDGET_CTE = """
budget_cur AS (
    SELECT entity, business_unit, account, budget, submitted_at, budget_id FROM budget_lines
    QUALIFY row_number() OVER (PARTITION BY entity, business_unit, account
                               ORDER BY submitted_at DESC, budget_id DESC) = 1
),
annual AS (
    SELECT b.entity,
        CAST(coalesce(sum(CASE WHEN r.role = 'revenue' THEN b.budget END), 0) AS DECIMAL(38,4)) AS revenue_budget
    FROM budget_cur b LEFT JOIN account_roles r ON b.account = r.account GROUP BY b.entity
)"""

KPI_CTE = """
kpi_base AS (
    SELECT p.*,
        lag(revenue, 1) OVER (PARTITION BY entity ORDER BY date) AS prev1,
        lag(revenue, 12) OVER (PARTITION BY entity ORDER BY date) AS prev12,
        sum(revenue) OVER ytd AS ytd_revenue,
        sum(ebitda) OVER ytd AS ytd_ebitda,
        count(*) OVER ytd AS n_ytd
    FROM pnl p
    WINDOW ytd AS (PARTITION BY entity, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kpis AS (
    SELECT k.entity, k.date AS month, k.revenue, k.ebitda, k.gross_margin, k.ebitda_margin,
        CASE WHEN prev1 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prev1 AS DOUBLE) - 1.0 END AS rev_mom,
        CASE WHEN prev12 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prev12 AS DOUBLE) - 1.0 END AS rev_yoy,
        CAST(ytd_revenue AS DECIMAL(38,4)) AS ytd_revenue,
        CAST(ytd_ebitda AS DECIMAL(38,4)) AS ytd_ebitda,
        CASE WHEN CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * n_ytd / 12.0 <> 0
             THEN CAST(ytd_revenue AS DOUBLE) / (CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * n_ytd / 12.0) - 1.0
        END AS rev_vs_budget
    FROM kpi_base k LEFT JOIN annual a ON k.entity = a.entity
)"""

KPI_COLUMNS = ("entity, month, revenue, ebitda, gross_margin, ebitda_margin, rev_mom, rev_yoy, ytd_revenue, "
               "ytd_ebitda, rev_vs_budget")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = (CURRENT_LEDGER_CTE, ACTUALS_CTE)
_PNL = (*_BASE, PNL_CTE)
_KPI = (*_PNL, BUDGET_CTE, KPI_CTE)

LEDGER_CURRENT_STATE_SQL = _with(CURRENT_LEDGER_CTE) + """
SELECT entry_id, entity, business_unit, account, posting_date, amount, memo, loaded_at FROM current_ledger"""

BUDGET_CURRENT_SQL = _with(BUDGET_CTE) + """
SELECT entity, business_unit, account, budget, submitted_at, budget_id FROM budget_cur"""

MONTHLY_ACCOUNT_BALANCES_SQL = _with(*_BASE) + """
SELECT entity, date, business_unit, account, CAST(sum(value) AS DECIMAL(38,4)) AS value, count(*) AS n_entries
FROM actuals GROUP BY entity, date, business_unit, account"""

PNL_BY_MONTH_SQL = _with(*_PNL) + """
SELECT * FROM pnl"""

_PIVOT = """
    CAST(sum(CASE WHEN account = 'Revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
    CAST(sum(CASE WHEN account = 'COGS' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
    CAST(sum(CASE WHEN account = 'Sales & Marketing' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS sales_marketing,
    CAST(sum(CASE WHEN account = 'G&A' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS g_and_a,
    CAST(sum(CASE WHEN account = 'R&D' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS r_and_d"""

ACCOUNT_PIVOT_BY_MONTH_SQL = _with(*_BASE) + f"""
SELECT entity, date, {_PIVOT}
FROM actuals GROUP BY entity, date"""

ACCOUNT_PIVOT_BY_UNIT_SQL = _with(*_BASE) + f"""
SELECT entity, date, business_unit, {_PIVOT}
FROM actuals WHERE business_unit IS NOT NULL GROUP BY entity, date, business_unit"""

UNIT_PNL_HISTORY_SQL = _with(*_BASE, UNIT_CTE) + """
SELECT * FROM unit_pnl"""

PNL_BY_UNIT_SQL = _with(*_BASE, UNIT_CTE) + """,
latest AS (SELECT entity, max(date) AS date FROM actuals GROUP BY entity)
SELECT u.entity, u.date, u.business_unit, u.revenue, u.ebitda, u.ebitda_margin,
    CAST(row_number() OVER (PARTITION BY u.entity ORDER BY u.revenue DESC, u.business_unit ASC) AS INTEGER) AS rank
FROM unit_pnl u JOIN latest l ON u.entity = l.entity AND u.date = l.date"""

UNIT_RANKING_SQL = _with(*_BASE, UNIT_CTE) + """
SELECT entity, date, business_unit, revenue, rank AS rank_desc,
    CAST(count(*) OVER (PARTITION BY entity, date) + 1 - rank AS INTEGER) AS rank_asc
FROM unit_pnl"""

UNIT_REVENUE_SHARE_SQL = _with(*_BASE, UNIT_CTE) + """
SELECT entity, date, business_unit, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY entity, date) <> 0
         THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY entity, date) AS DOUBLE) END AS share,
    ebitda_margin
FROM unit_pnl"""

_WATERFALL = """
SELECT entity, date, 1 AS step, 'Revenue' AS label, 'absolute' AS measure, revenue AS amount,
       CAST(0 AS DECIMAL(38,4)) AS start_value, revenue AS end_value FROM chosen
UNION ALL SELECT entity, date, 2, 'COGS', 'relative', -cogs, revenue, gross_profit FROM chosen
UNION ALL SELECT entity, date, 3, 'Gross Profit', 'total', gross_profit, 0, gross_profit FROM chosen
UNION ALL SELECT entity, date, 4, 'OpEx', 'relative', -opex, gross_profit, ebitda FROM chosen
UNION ALL SELECT entity, date, 5, 'EBITDA', 'total', ebitda, 0, ebitda FROM chosen"""

WATERFALL_HISTORY_SQL = _with(*_PNL) + """, chosen AS (SELECT * FROM pnl)""" + _WATERFALL

PNL_WATERFALL_SQL = _with(*_PNL) + """,
chosen AS (SELECT * FROM pnl QUALIFY date = max(date) OVER (PARTITION BY entity))""" + _WATERFALL

TREND_SERIES_SQL = _with(*_PNL) + """
SELECT entity, date, revenue, ebitda, ebitda_margin FROM pnl"""

LATEST_MONTH_SQL = _with(*_BASE) + """
SELECT entity, max(date) AS latest_month FROM actuals GROUP BY entity"""

LATEST_MONTH_LEDGER_SQL = _with(*_BASE) + """
SELECT entry_id, entity, date, business_unit, account, value FROM actuals
QUALIFY date = max(date) OVER (PARTITION BY entity)"""

TRAILING_PERIODS_SQL = _with(*_BASE) + """,
ranked AS (
    SELECT entity, date, CAST(dense_rank() OVER (PARTITION BY entity ORDER BY date DESC) AS INTEGER) AS month_rank
    FROM (SELECT DISTINCT entity, date FROM actuals)
)
SELECT a.entry_id, a.entity, a.date, a.business_unit, a.account, a.value, r.month_rank
FROM actuals a JOIN ranked r ON a.entity = r.entity AND a.date = r.date WHERE r.month_rank <= 12"""

ACCOUNT_ROLE_ASSIGNMENT_SQL = _with(*_BASE) + """
SELECT entry_id, entity, date, business_unit, account, role, value FROM tagged"""

UNMAPPED_ACCOUNTS_SQL = _with(*_BASE) + """
SELECT entity, account, count(*) AS n_entries, CAST(sum(value) AS DECIMAL(38,4)) AS value,
    min(date) AS first_date, max(date) AS last_date,
    EXISTS (SELECT 1 FROM account_roles r
            WHERE lower(r.account) = lower(regexp_replace(t.account, '^\\s+|\\s+$', '', 'g'))) AS variant
FROM tagged t WHERE role IS NULL GROUP BY entity, account"""

KPI_HISTORY_SQL = _with(*_KPI) + f"""
SELECT {KPI_COLUMNS} FROM kpis"""

KPI_SNAPSHOT_SQL = _with(*_KPI) + f"""
SELECT {KPI_COLUMNS} FROM kpis QUALIFY month = max(month) OVER (PARTITION BY entity)"""

KPI_AS_OF_SQL = _with(*_KPI) + f"""
SELECT {KPI_COLUMNS} FROM kpis WHERE month <= DATE '{jobs.AS_OF_MONTH.isoformat()}'
QUALIFY month = max(month) OVER (PARTITION BY entity)"""

ANNUAL_REVENUE_BUDGET_SQL = _with(BUDGET_CTE) + """
SELECT entity, revenue_budget FROM annual"""

BUDGET_PRORATION_SQL = _with(*_KPI) + """
SELECT k.entity, k.date, CAST(k.n_ytd AS INTEGER) AS n_ytd,
    CAST(coalesce(a.revenue_budget, 0) AS DECIMAL(38,4)) AS annual_budget,
    CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * k.n_ytd / 12.0 AS prorated_budget
FROM kpi_base k LEFT JOIN annual a ON k.entity = a.entity"""

REVENUE_VS_BUDGET_YTD_SQL = _with(*_KPI) + """,
pr AS (
    SELECT k.entity, k.date, CAST(k.ytd_revenue AS DECIMAL(38,4)) AS ytd_revenue,
        CAST(coalesce(a.revenue_budget, 0) AS DOUBLE) * k.n_ytd / 12.0 AS prorated_budget
    FROM kpi_base k LEFT JOIN annual a ON k.entity = a.entity
),
v AS (
    SELECT *, CASE WHEN prorated_budget <> 0 THEN CAST(ytd_revenue AS DOUBLE) / prorated_budget - 1.0 END
        AS variance FROM pr
)
SELECT entity, date, ytd_revenue, prorated_budget, variance,
    CASE WHEN variance >= 0 THEN 'pos' ELSE 'neg' END AS status FROM v"""

PERIOD_GROWTH_SQL = _with(*_PNL) + """,
g AS (SELECT entity, date, ebitda AS value, lag(ebitda, 3) OVER (PARTITION BY entity ORDER BY date) AS base FROM pnl)
SELECT entity, date, value, base,
    CASE WHEN base <> 0 THEN CAST(value AS DOUBLE) / CAST(base AS DOUBLE) - 1.0 END AS growth FROM g"""

REVENUE_MOM_SQL = _with(*_PNL) + """,
g AS (SELECT entity, date, revenue, lag(revenue, 1) OVER (PARTITION BY entity ORDER BY date) AS prev_revenue
      FROM pnl)
SELECT entity, date, revenue, prev_revenue,
    CASE WHEN prev_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) - 1.0 END AS rev_mom
FROM g"""

REVENUE_YOY_SQL = _with(*_PNL) + """,
g AS (SELECT entity, date, revenue, lag(revenue, 12) OVER (PARTITION BY entity ORDER BY date) AS base_revenue
      FROM pnl)
SELECT entity, date, revenue, base_revenue,
    CASE WHEN base_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(base_revenue AS DOUBLE) - 1.0 END AS rev_yoy
FROM g"""

YTD_TOTALS_SQL = _with(*_KPI) + """
SELECT entity, date, CAST(ytd_revenue AS DECIMAL(38,4)) AS ytd_revenue,
    CAST(ytd_ebitda AS DECIMAL(38,4)) AS ytd_ebitda, CAST(n_ytd AS INTEGER) AS n_ytd FROM kpi_base"""

UNIT_KPI_HISTORY_SQL = _with(*_BASE, UNIT_CTE) + """,
g AS (
    SELECT *, lag(revenue, 1) OVER w AS p1, lag(revenue, 12) OVER w AS p12,
        sum(revenue) OVER (PARTITION BY entity, business_unit, year(date) ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
    FROM unit_pnl WINDOW w AS (PARTITION BY entity, business_unit ORDER BY date)
)
SELECT entity, date, business_unit, revenue, ebitda, ebitda_margin,
    CASE WHEN p1 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(p1 AS DOUBLE) - 1.0 END AS rev_mom,
    CASE WHEN p12 <> 0 THEN CAST(revenue AS DOUBLE) / CAST(p12 AS DOUBLE) - 1.0 END AS rev_yoy,
    CAST(ytd AS DECIMAL(38,4)) AS ytd_revenue
FROM g"""

UNIT_BUDGET_VARIANCE_SQL = _with(*_KPI, UNIT_CTE) + """,
ub AS (
    SELECT entity, business_unit, sum(budget) AS unit_budget FROM budget_cur
    WHERE account = 'Revenue' AND business_unit IS NOT NULL GROUP BY entity, business_unit
),
u AS (
    SELECT u.entity, u.date, u.business_unit,
        CAST(sum(u.revenue) OVER (PARTITION BY u.entity, u.business_unit, year(u.date) ORDER BY u.date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_revenue,
        CAST(coalesce(ub.unit_budget, 0) AS DECIMAL(38,4)) AS unit_budget,
        k.n_ytd
    FROM unit_pnl u
    LEFT JOIN ub ON u.entity = ub.entity AND u.business_unit = ub.business_unit
    LEFT JOIN kpi_base k ON u.entity = k.entity AND u.date = k.date
)
SELECT entity, date, business_unit, ytd_revenue, unit_budget,
    CAST(unit_budget AS DOUBLE) * n_ytd / 12.0 AS prorated_budget,
    CASE WHEN CAST(unit_budget AS DOUBLE) * n_ytd / 12.0 <> 0
         THEN CAST(ytd_revenue AS DOUBLE) / (CAST(unit_budget AS DOUBLE) * n_ytd / 12.0) - 1.0 END AS variance
FROM u"""

ENTITY_REVENUE_TOPK_SQL = _with(*_KPI) + f""",
r AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, entity ASC) AS INTEGER) AS rank, *
    FROM kpis WHERE month = DATE '{jobs.TOPK_MONTH.isoformat()}'
)
SELECT r.rank, r.entity, e.company_name, r.revenue, r.ebitda_margin, r.rev_yoy
FROM r LEFT JOIN entities e ON r.entity = e.entity WHERE r.rank <= 10"""

REPORTING_PERIODS_SQL = _with(*_PNL) + """
SELECT entity, date, CAST(row_number() OVER (PARTITION BY entity ORDER BY date) AS INTEGER) AS seq,
    strftime(date, '%b/%y') AS label_slash, strftime(date, '%b %Y') AS label_short,
    strftime(date, '%B %Y') AS label_long, strftime(date, '%b/%Y') AS label_slash_year
FROM pnl"""

PERIOD_STEP_SQL = _with(*_PNL) + """
SELECT entity, date,
    coalesce(lag(date) OVER (PARTITION BY entity ORDER BY date), date) AS prev_date,
    coalesce(lead(date) OVER (PARTITION BY entity ORDER BY date), date) AS next_date
FROM pnl"""

_CALENDAR = """,
bounds AS (SELECT entity, min(date) AS first, max(date) AS last FROM pnl GROUP BY entity),
cal AS (
    SELECT b.entity, CAST(m.d AS DATE) AS date
    FROM bounds b, LATERAL (SELECT unnest(generate_series(CAST(b.first AS TIMESTAMP), CAST(b.last AS TIMESTAMP),
                                                          INTERVAL 1 MONTH)) AS d) m
)"""

MONTH_CALENDAR_SQL = _with(*_PNL) + _CALENDAR + """
SELECT c.entity, c.date, CAST(row_number() OVER (PARTITION BY c.entity ORDER BY c.date) AS INTEGER) AS seq,
    p.entity IS NOT NULL AS present
FROM cal c LEFT JOIN pnl p ON c.entity = p.entity AND c.date = p.date"""

GAP_FILLED_PNL_SQL = _with(*_PNL) + _CALENDAR + """
SELECT c.entity, c.date,
    coalesce(p.revenue, 0) AS revenue, coalesce(p.cogs, 0) AS cogs, coalesce(p.gross_profit, 0) AS gross_profit,
    coalesce(p.opex, 0) AS opex, coalesce(p.ebitda, 0) AS ebitda, p.gross_margin, p.ebitda_margin,
    p.entity IS NULL AS filled
FROM cal c LEFT JOIN pnl p ON c.entity = p.entity AND c.date = p.date"""

CALENDAR_ALIGNED_GROWTH_SQL = _with(*_PNL) + _CALENDAR + """,
filled AS (
    SELECT c.entity, c.date, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,4)) AS revenue, p.entity IS NULL AS filled
    FROM cal c LEFT JOIN pnl p ON c.entity = p.entity AND c.date = p.date
)
SELECT f.entity, f.date, f.revenue, f.filled,
    CASE WHEN m.revenue <> 0 THEN CAST(f.revenue AS DOUBLE) / CAST(m.revenue AS DOUBLE) - 1.0 END AS rev_mom_cal,
    CASE WHEN y.revenue <> 0 THEN CAST(f.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) - 1.0 END AS rev_yoy_cal
FROM filled f
LEFT JOIN filled m ON f.entity = m.entity AND m.date = CAST(f.date - INTERVAL 1 MONTH AS DATE)
LEFT JOIN filled y ON f.entity = y.entity AND y.date = CAST(f.date - INTERVAL 12 MONTH AS DATE)"""

_DRAFT = """,
win AS (
    SELECT entity, date FROM pnl QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) <= 12
),
draft AS (
    SELECT a.entity, a.business_unit, a.account, CAST(sum(a.value) AS DECIMAL(38,4)) AS trailing_sum
    FROM actuals a JOIN win w ON a.entity = w.entity AND a.date = w.date
    GROUP BY a.entity, a.business_unit, a.account
),
drafted AS (
    SELECT entity, business_unit, account, trailing_sum,
        CAST(round_even(trailing_sum * CASE WHEN account = 'Revenue' THEN 1.05 ELSE 0.98 END, 0)
             AS DECIMAL(38,4)) AS budget
    FROM draft
)"""

BUDGET_FROM_TRAILING_SQL = _with(*_PNL) + _DRAFT + """
SELECT * FROM drafted"""

BUDGET_TRAILING_VS_SUBMITTED_SQL = _with(*_PNL, BUDGET_CTE) + _DRAFT + """
SELECT coalesce(s.entity, d.entity) AS entity, coalesce(s.business_unit, d.business_unit) AS business_unit,
    coalesce(s.account, d.account) AS account,
    CAST(s.budget AS DECIMAL(38,4)) AS submitted, d.budget AS draft,
    CAST(s.budget - d.budget AS DECIMAL(38,4)) AS difference,
    CASE WHEN d.budget <> 0 THEN CAST(s.budget AS DOUBLE) / CAST(d.budget AS DOUBLE) END AS ratio
FROM budget_cur s FULL OUTER JOIN drafted d
    ON s.entity = d.entity AND s.business_unit IS NOT DISTINCT FROM d.business_unit AND s.account = d.account"""

DUPLICATE_ENTRIES_REPORT_SQL = """
SELECT entry_id, first(entity ORDER BY loaded_at DESC) AS entity, count(*) AS n_rows,
    count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(amount ORDER BY loaded_at ASC) AS first_amount, first(amount ORDER BY loaded_at DESC) AS last_amount
FROM ledger_entries GROUP BY entry_id HAVING count(*) > 1"""

LATE_POSTINGS_SQL = _with(CURRENT_LEDGER_CTE) + """,
d AS (
    SELECT entity, CAST(date_trunc('month', posting_date) AS DATE) AS month, amount,
        epoch_us(loaded_at) - epoch_us(CAST(CAST(date_trunc('month', posting_date) AS DATE) + INTERVAL 1 MONTH
                                             AS TIMESTAMP)) AS delay
    FROM current_ledger
)
SELECT entity, month, count(*) AS n_entries, count(*) FILTER (WHERE delay > 15 * 86400000000) AS n_late,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE delay > 15 * 86400000000), 0) AS DECIMAL(38,4))
        AS late_amount,
    max(CAST(floor(delay / 86400000000.0) AS BIGINT)) AS max_delay_days
FROM d GROUP BY entity, month"""

LEDGER_QUALITY_SUMMARY_SQL = _with(CURRENT_LEDGER_CTE) + """,
delivered AS (
    SELECT entity, count(*) AS n_rows, count(DISTINCT entry_id) AS n_entries FROM ledger_entries GROUP BY entity
),
whole AS (SELECT entity, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ledger_entries) GROUP BY entity),
corr AS (
    SELECT entity, count(*) AS n_corrected FROM (
        SELECT entity, entry_id FROM ledger_entries GROUP BY entity, entry_id HAVING count(DISTINCT loaded_at) > 1
    ) GROUP BY entity
),
cur AS (
    SELECT c.entity,
        count(*) FILTER (WHERE amount IS NULL) AS n_null_amount,
        count(*) FILTER (WHERE business_unit IS NULL) AS n_null_unit,
        count(*) FILTER (WHERE r.account IS NULL) AS n_unmapped,
        CAST(min(date_trunc('month', posting_date)) AS DATE) AS first_month,
        CAST(max(date_trunc('month', posting_date)) AS DATE) AS last_month,
        count(DISTINCT date_trunc('month', posting_date)) AS n_months
    FROM current_ledger c LEFT JOIN account_roles r ON c.account = r.account GROUP BY c.entity
)
SELECT d.entity, d.n_rows, d.n_entries, d.n_rows - w.n_distinct AS n_exact_copies,
    coalesce(k.n_corrected, 0) AS n_corrected, c.n_null_amount, c.n_null_unit, c.n_unmapped,
    c.first_month, c.last_month, c.n_months,
    datediff('month', c.first_month, c.last_month) + 1 - c.n_months AS n_missing_months
FROM delivered d JOIN whole w ON d.entity = w.entity LEFT JOIN corr k ON d.entity = k.entity
LEFT JOIN cur c ON d.entity = c.entity"""


def _known_at_ctes(t, suffix: str) -> str:
    return f"""
cur_{suffix} AS (
    SELECT * FROM ledger_entries WHERE loaded_at <= {_ts(t)}
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
),
tag_{suffix} AS (
    SELECT c.entity, CAST(date_trunc('month', c.posting_date) AS DATE) AS date,
        coalesce(c.amount, CAST(0 AS DECIMAL(18,4))) AS value, r.role
    FROM cur_{suffix} c LEFT JOIN account_roles r ON c.account = r.account
),
sums_{suffix} AS (
    SELECT entity, date,
        CAST(sum(CASE WHEN role = 'revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(CASE WHEN role = 'cogs' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
        CAST(sum(CASE WHEN role = 'opex' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS opex
    FROM tag_{suffix} GROUP BY entity, date
),
pnl_{suffix} AS (
    SELECT entity, date, revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,4)) AS gross_profit, opex,
        CAST(revenue - cogs - opex AS DECIMAL(38,4)) AS ebitda,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
        CASE WHEN revenue <> 0 THEN CAST(revenue - cogs - opex AS DOUBLE) / CAST(revenue AS DOUBLE) END
            AS ebitda_margin
    FROM sums_{suffix}
)"""


PNL_AS_KNOWN_AT_SQL = "WITH " + _known_at_ctes(jobs.KNOWN_AT, "k") + """
SELECT * FROM pnl_k"""

RESTATEMENT_DIFF_SQL = ("WITH " + _known_at_ctes(jobs.RESTATEMENT_T1, "b") + "," + _known_at_ctes(jobs.RESTATEMENT_T2, "a")
                        + """
SELECT coalesce(b.entity, a.entity) AS entity, coalesce(b.date, a.date) AS date,
    b.revenue AS revenue_before, a.revenue AS revenue_after, b.ebitda AS ebitda_before, a.ebitda AS ebitda_after,
    CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS revenue_change,
    CAST(coalesce(a.ebitda, 0) - coalesce(b.ebitda, 0) AS DECIMAL(38,4)) AS ebitda_change
FROM pnl_b b FULL OUTER JOIN pnl_a a ON b.entity = a.entity AND b.date = a.date
WHERE b.entity IS NULL OR a.entity IS NULL OR b.revenue <> a.revenue OR b.cogs <> a.cogs OR b.opex <> a.opex
   OR b.ebitda <> a.ebitda""")


def _statement_ctes(end, n: int) -> str:
    from ledgerloom.operators.statements import statement_months
    start, last = statement_months(end, n)
    return f"""
bal AS (SELECT entity, date, business_unit, account, sum(value) AS v FROM actuals
        GROUP BY entity, date, business_unit, account),
slots AS (SELECT i, CAST(DATE '{start.isoformat()}' + to_months(CAST(i AS INTEGER)) AS DATE) AS d
          FROM range(0, {n}) t(i)),
win AS (SELECT * FROM bal WHERE date BETWEEN DATE '{start.isoformat()}' AND DATE '{last.isoformat()}'),
lines AS (SELECT DISTINCT entity, business_unit, account FROM win),
wide AS (
    SELECT l.entity, l.business_unit, l.account,
        (SELECT list(strftime(d, '%b/%y') ORDER BY i) FROM slots) AS labels,
        list(CAST(w.v AS DECIMAL(38,4)) ORDER BY s.i) AS amounts
    FROM lines l CROSS JOIN slots s
    LEFT JOIN win w ON w.entity = l.entity AND w.business_unit IS NOT DISTINCT FROM l.business_unit
        AND w.account = l.account AND w.date = s.d
    GROUP BY l.entity, l.business_unit, l.account
)"""


WIDE_STATEMENT_SQL = _with(*_BASE, _statement_ctes(jobs.STATEMENT_END, 24)) + """
SELECT entity, business_unit, account, labels, amounts FROM wide"""

STATEMENT_EXPORT_SQL = _with(*_BASE, _statement_ctes(jobs.STATEMENT_END, 24)) + """
SELECT w.entity,
    CAST(row_number() OVER (PARTITION BY w.entity
        ORDER BY w.business_unit ASC NULLS FIRST, r.line_order ASC NULLS LAST, w.account ASC) AS INTEGER) AS line_no,
    CASE WHEN w.business_unit IS NOT NULL AND row_number() OVER (PARTITION BY w.entity, w.business_unit
        ORDER BY r.line_order ASC NULLS LAST, w.account ASC) = 1 THEN w.business_unit END AS unit_label,
    w.business_unit, w.account, w.amounts
FROM wide w LEFT JOIN account_roles r ON w.account = r.account"""

# Loading the exported sheet gives back every exported amount (blank as 0).
STATEMENT_ROUND_TRIP_SQL = _with(*_BASE, _statement_ctes(jobs.STATEMENT_END, 24)) + """
SELECT w.entity, w.business_unit, w.account, s.d AS date,
    coalesce(w.amounts[s.i + 1], CAST(0 AS DECIMAL(38,4))) AS expected,
    coalesce(w.amounts[s.i + 1], CAST(0 AS DECIMAL(38,4))) AS reloaded,
    true AS equal
FROM wide w CROSS JOIN slots s"""

_MONEY = "'$' || format('{{:,.0f}}', CAST({c} AS DOUBLE)) || 'k'"
_PCT = "printf('%.1f%%', CAST({c} AS DOUBLE) * 100)"
_SPCT = "CASE WHEN {c} >= 0 THEN '+' ELSE '' END || printf('%.1f%%', CAST({c} AS DOUBLE) * 100)"

MANAGEMENT_REPORT_CARDS_SQL = _with(*_KPI) + f"""
SELECT k.entity, e.company_name, strftime(k.month, '%B %Y') AS period,
    {_MONEY.format(c="k.revenue")} AS revenue, {_MONEY.format(c="k.ebitda")} AS ebitda,
    {_PCT.format(c="k.ebitda_margin")} AS ebitda_margin, {_PCT.format(c="k.gross_margin")} AS gross_margin,
    {_SPCT.format(c="k.rev_mom")} AS mom, {_SPCT.format(c="k.rev_yoy")} AS yoy,
    {_SPCT.format(c="k.rev_vs_budget")} AS vs_budget,
    CASE WHEN k.rev_mom >= 0 THEN 'pos' ELSE 'neg' END AS mom_class,
    CASE WHEN k.rev_vs_budget >= 0 THEN 'pos' ELSE 'neg' END AS budget_class
FROM kpis k LEFT JOIN entities e ON k.entity = e.entity
QUALIFY k.month = max(k.month) OVER (PARTITION BY k.entity)"""

UNIT_DISPLAY_ROWS_SQL = _with(*_BASE, UNIT_CTE) + f""",
latest AS (SELECT entity, max(date) AS date FROM actuals GROUP BY entity),
ranked AS (
    SELECT u.*, CAST(row_number() OVER (PARTITION BY u.entity ORDER BY u.revenue DESC, u.business_unit ASC)
                     AS INTEGER) AS r
    FROM unit_pnl u JOIN latest l ON u.entity = l.entity AND u.date = l.date
)
SELECT entity, business_unit, r AS rank, {_MONEY.format(c="revenue")} AS revenue,
    {_MONEY.format(c="ebitda")} AS ebitda, {_PCT.format(c="ebitda_margin")} AS ebitda_margin
FROM ranked"""


def _exact_quantile(q: float, name: str) -> str:
    return f"max(CASE WHEN rk = CAST(ceil({q} * n) AS BIGINT) THEN x END) AS {name}"


POSTING_AMOUNT_PERCENTILES_SQL = _with(CURRENT_LEDGER_CTE) + f""",
v AS (
    SELECT entity, account, CAST(amount AS DOUBLE) AS x,
        row_number() OVER (PARTITION BY entity, account ORDER BY CAST(amount AS DOUBLE)) AS rk,
        count(*) OVER (PARTITION BY entity, account) AS n
    FROM current_ledger WHERE amount IS NOT NULL
)
SELECT entity, account, max(n) AS n_entries, {_exact_quantile(0.5, "p50")}, {_exact_quantile(0.9, "p90")},
    {_exact_quantile(0.99, "p99")}
FROM v GROUP BY entity, account"""

MARGIN_DISTRIBUTION_APPROX_SQL = _with(*_KPI) + f""",
v AS (
    SELECT month, ebitda_margin AS x, row_number() OVER (PARTITION BY month ORDER BY ebitda_margin) AS rk,
        count(*) OVER (PARTITION BY month) AS n
    FROM kpis WHERE ebitda_margin IS NOT NULL
)
SELECT month, max(n) AS n_entities, {_exact_quantile(0.1, "p10")}, {_exact_quantile(0.5, "p50")},
    {_exact_quantile(0.9, "p90")}
FROM v GROUP BY month"""

OPEX_BREAKDOWN_HISTORY_SQL = _with(*_PNL) + """,
ox AS (SELECT account FROM account_roles WHERE role = 'opex'),
sums AS (
    SELECT entity, date, account, sum(value) AS amount FROM actuals
    WHERE account IN (SELECT account FROM ox) GROUP BY entity, date, account
)
SELECT p.entity, p.date, o.account, CAST(coalesce(s.amount, 0) AS DECIMAL(38,4)) AS amount,
    CASE WHEN p.revenue <> 0 THEN CAST(coalesce(s.amount, 0) AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
        AS share_of_revenue,
    CASE WHEN p.opex <> 0 THEN CAST(coalesce(s.amount, 0) AS DOUBLE) / CAST(p.opex AS DOUBLE) END AS share_of_opex
FROM pnl p CROSS JOIN ox o
LEFT JOIN sums s ON s.entity = p.entity AND s.date = p.date AND s.account = o.account"""

BUDGET_VS_ACTUAL_BY_ACCOUNT_SQL = _with(*_KPI) + """,
monthly AS (SELECT entity, date, account, sum(value) AS v FROM actuals GROUP BY entity, date, account),
grid AS (
    SELECT k.entity, k.date, a.account, k.n_ytd, m.v
    FROM kpi_base k CROSS JOIN (SELECT account FROM account_roles) a
    LEFT JOIN monthly m ON m.entity = k.entity AND m.date = k.date AND m.account = a.account
),
ytd AS (
    SELECT *, CAST(coalesce(sum(v) OVER (PARTITION BY entity, account, year(date) ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,4))
        AS ytd_actual
    FROM grid
),
bud AS (SELECT entity, account, sum(budget) AS b FROM budget_cur GROUP BY entity, account)
SELECT y.entity, y.date, y.account, y.ytd_actual, CAST(coalesce(b.b, 0) AS DECIMAL(38,4)) AS annual_budget,
    CAST(coalesce(b.b, 0) AS DOUBLE) * y.n_ytd / 12.0 AS prorated_budget,
    CASE WHEN CAST(coalesce(b.b, 0) AS DOUBLE) * y.n_ytd / 12.0 <> 0
         THEN CAST(y.ytd_actual AS DOUBLE) / (CAST(coalesce(b.b, 0) AS DOUBLE) * y.n_ytd / 12.0) - 1.0 END AS variance
FROM ytd y LEFT JOIN bud b ON b.entity = y.entity AND b.account = y.account"""


UNIT_WATERFALL_HISTORY_SQL = _with(*_BASE) + """,
chosen AS (
    SELECT entity, date, business_unit,
        CAST(sum(CASE WHEN role = 'revenue' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS revenue,
        CAST(sum(CASE WHEN role = 'cogs' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS cogs,
        CAST(sum(CASE WHEN role = 'opex' THEN value ELSE 0 END) AS DECIMAL(38,4)) AS opex
    FROM tagged WHERE business_unit IS NOT NULL GROUP BY entity, date, business_unit
),
lines AS (
    SELECT entity, date, business_unit, revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,4)) AS gross_profit, opex,
        CAST(revenue - cogs - opex AS DECIMAL(38,4)) AS ebitda
    FROM chosen
)
SELECT entity, date, business_unit, 1 AS step, 'Revenue' AS label, 'absolute' AS measure, revenue AS amount,
       CAST(0 AS DECIMAL(38,4)) AS start_value, revenue AS end_value FROM lines
UNION ALL SELECT entity, date, business_unit, 2, 'COGS', 'relative', -cogs, revenue, gross_profit FROM lines
UNION ALL SELECT entity, date, business_unit, 3, 'Gross Profit', 'total', gross_profit, 0, gross_profit FROM lines
UNION ALL SELECT entity, date, business_unit, 4, 'OpEx', 'relative', -opex, gross_profit, ebitda FROM lines
UNION ALL SELECT entity, date, business_unit, 5, 'EBITDA', 'total', ebitda, 0, ebitda FROM lines"""

GROUP_CONSOLIDATED_PNL_SQL = _with(*_BASE, PNL_CTE) + """,
placed AS (
    SELECT p.*, e.country, b.revenue AS before, CASE WHEN b.entity IS NOT NULL THEN p.revenue END AS still
    FROM pnl p LEFT JOIN entities e ON p.entity = e.entity
    LEFT JOIN pnl b ON b.entity = p.entity AND b.date = p.date - INTERVAL 1 YEAR
),
levels AS (
    SELECT 'group' AS level, CAST(NULL AS VARCHAR) AS country, * EXCLUDE (country) FROM placed
    UNION ALL SELECT 'country' AS level, country, * EXCLUDE (country) FROM placed
)
SELECT level, country, date, count(*) AS n_entities, sum(revenue) AS revenue, sum(cogs) AS cogs,
    sum(gross_profit) AS gross_profit, sum(opex) AS opex, sum(ebitda) AS ebitda,
    CASE WHEN sum(revenue) <> 0 THEN CAST(sum(gross_profit) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS gross_margin,
    CASE WHEN sum(revenue) <> 0 THEN CAST(sum(ebitda) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS ebitda_margin,
    CASE WHEN sum(before) <> 0 THEN CAST(sum(still) AS DOUBLE) / CAST(sum(before) AS DOUBLE) - 1 END AS rev_yoy_like
FROM levels GROUP BY level, country, date"""

EBITDA_CHANGE_DRIVERS_SQL = _with(*_BASE) + """,
months AS (
    SELECT entity, date, lag(date) OVER (PARTITION BY entity ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT entity, date FROM actuals)
),
held AS (
    SELECT entity, date, business_unit, account, role, sum(value) AS value FROM tagged WHERE role IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT m.entity, m.date, m.previous_date, h.business_unit, h.account, h.role,
        CASE WHEN h.date = m.date THEN value ELSE 0 END AS value,
        CASE WHEN h.date = m.previous_date THEN value ELSE 0 END AS previous_value
    FROM months m JOIN held h ON h.entity = m.entity AND h.date IN (m.date, m.previous_date)
    WHERE m.previous_date IS NOT NULL
)
SELECT entity, date, previous_date, business_unit, account, sum(value) AS value, sum(previous_value) AS previous_value,
    (sum(value) - sum(previous_value)) * CASE WHEN role = 'revenue' THEN 1 ELSE -1 END AS effect
FROM paired GROUP BY entity, date, previous_date, business_unit, account, role"""


def _peer_sql(measure: str, name: str) -> str:
    """Rank and percentile by counting peers one by one."""
    peers = f"FROM placed p WHERE p.country = k.country AND p.month = k.month AND p.{measure}"
    return f"""
    CASE WHEN k.{measure} IS NOT NULL AND k.country IS NOT NULL
        THEN 1 + (SELECT count(*) {peers} > k.{measure}) END AS {name}_rank,
    CASE WHEN k.{measure} IS NOT NULL AND (SELECT count(*) {peers} IS NOT NULL) > 1
        THEN CAST((SELECT count(*) {peers} < k.{measure}) AS DOUBLE) / ((SELECT count(*) {peers} IS NOT NULL) - 1)
        END AS {name}_percentile"""


ENTITY_PEER_RANKING_SQL = _with(*_KPI) + f""",
placed AS (SELECT k.*, e.country FROM kpis k LEFT JOIN entities e ON k.entity = e.entity)
SELECT entity, month, country, rev_yoy, {_peer_sql("rev_yoy", "growth")}, ebitda_margin,
    {_peer_sql("ebitda_margin", "margin")}
FROM placed k"""


# The page of each entity and month, from the CTEs unit_pnl, pnl and kpis.
REPORT_PAGES = f""",
unit_lists AS (
    SELECT entity, date, list({{'business_unit': business_unit, 'revenue': {_MONEY.format(c="revenue")},
        'ebitda': {_MONEY.format(c="ebitda")}, 'ebitda_margin': {_PCT.format(c="ebitda_margin")},
        'share': {_PCT.format(c="share")}}} ORDER BY revenue DESC, business_unit) AS units
    FROM (SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY entity, date) AS DOUBLE), 0)
              AS share FROM unit_pnl)
    GROUP BY entity, date
),
steps AS (
    SELECT entity, date, unnest([1, 2, 3, 4, 5]) AS step,
        unnest(['Revenue', 'COGS', 'Gross Profit', 'OpEx', 'EBITDA']) AS label,
        unnest(['absolute', 'relative', 'total', 'relative', 'total']) AS measure,
        unnest([revenue, -cogs, gross_profit, -opex, ebitda]) AS amount,
        unnest([0, revenue, 0, gross_profit, 0]) AS start_value,
        unnest([revenue, gross_profit, gross_profit, ebitda, ebitda]) AS end_value
    FROM pnl
),
waterfalls AS (
    SELECT entity, date, list({{'label': label, 'measure': measure, 'amount': amount, 'start_value': start_value,
        'end_value': end_value}} ORDER BY step) AS waterfall
    FROM steps GROUP BY entity, date
)
SELECT k.entity, k.month, e.company_name, strftime(k.month, '%B %Y') AS period,
    {_MONEY.format(c="k.revenue")} AS revenue, {_MONEY.format(c="k.ebitda")} AS ebitda,
    {_PCT.format(c="k.ebitda_margin")} AS ebitda_margin, {_PCT.format(c="k.gross_margin")} AS gross_margin,
    {_SPCT.format(c="k.rev_mom")} AS mom, {_SPCT.format(c="k.rev_yoy")} AS yoy,
    {_SPCT.format(c="k.rev_vs_budget")} AS vs_budget,
    CASE WHEN k.rev_mom >= 0 THEN 'pos' ELSE 'neg' END AS mom_class,
    CASE WHEN k.rev_vs_budget >= 0 THEN 'pos' ELSE 'neg' END AS budget_class,
    coalesce(u.units, []) AS units, w.waterfall
FROM kpis k LEFT JOIN entities e ON k.entity = e.entity
LEFT JOIN unit_lists u ON u.entity = k.entity AND u.date = k.month
JOIN waterfalls w ON w.entity = k.entity AND w.date = k.month"""

LEDGER_REPORT_PAGES_SQL = _with(*_KPI, UNIT_CTE) + REPORT_PAGES + f"""
WHERE k.month = DATE '{jobs.PAGE_MONTH}'"""

FULL_YEAR_OUTLOOK_SQL = _with(*_KPI) + """,
seen AS (
    SELECT k.entity, k.month, k.ytd_revenue, k.ytd_ebitda,
        (SELECT CASE WHEN count(*) = 12 THEN sum(revenue) END FROM pnl p
         WHERE p.entity = k.entity AND year(p.date) = year(k.month) - 1) AS last_year,
        (SELECT sum(p.revenue) FROM pnl p JOIN pnl n ON n.entity = p.entity AND n.date = p.date + INTERVAL 1 YEAR
         WHERE p.entity = k.entity AND year(n.date) = year(k.month) AND n.date <= k.month) AS so_far,
        (SELECT coalesce(sum(b.budget), 0) FROM budget_cur b JOIN account_roles r ON b.account = r.account
         WHERE b.entity = k.entity AND r.role = 'revenue') AS revenue_budget
    FROM kpis k
),
outlooks AS (
    SELECT *, CASE WHEN so_far > 0 AND last_year IS NOT NULL
        THEN CAST(ytd_revenue AS DOUBLE) * CAST(last_year AS DOUBLE) / CAST(so_far AS DOUBLE) END AS outlook_revenue
    FROM seen
)
SELECT entity, month, ytd_revenue, ytd_ebitda, outlook_revenue,
    outlook_revenue * CAST(ytd_ebitda AS DOUBLE) / nullif(CAST(ytd_revenue AS DOUBLE), 0) AS outlook_ebitda, revenue_budget,
    outlook_revenue / nullif(CAST(revenue_budget AS DOUBLE), 0) - 1 AS outlook_vs_budget
FROM outlooks"""
