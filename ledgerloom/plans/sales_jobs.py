"""The management report over sales orders.

Reads the ``orders``, ``lineitem``, ``customer``, ``nation`` and ``region`` tables of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sales
from ledgerloom.sources.store import job_dir
from ledgerloom.sources.tables import table_path


def sales_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sales per region and nation, and return the report per region."""
    orders, customers, nations, regions = (
        spark.read.parquet(table_path(data_dir, name)) for name in ("orders", "customer", "nation", "region"))
    path = job_dir(spark, "monthly_sales")
    sales.monthly_sales(orders, customers, nations, regions).write.parquet(path)
    return sales.sales_by_region(spark.read.parquet(path))


def sales_price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each region's revenue changed from year to year."""
    return sales.sales_price_volume_mix(*(
        spark.read.parquet(table_path(data_dir, name)) for name in ("lineitem", "orders", "customer", "nation", "region")))


SALES_BY_REGION_REPORT_SQL = """
WITH priced AS (
    SELECT r_name AS region, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
        CAST(CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END AS DECIMAL(38,6)) AS price
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL
),
totals AS (SELECT region, month, sum(price) AS revenue FROM priced GROUP BY region, month)
SELECT region, month, CAST(revenue AS DOUBLE) AS revenue,
    CAST(revenue AS DOUBLE) / nullif(lag(revenue) OVER (PARTITION BY region ORDER BY month), 0) - 1 AS rev_mom,
    CAST(revenue AS DOUBLE) / nullif(lag(revenue, 12) OVER (PARTITION BY region ORDER BY month), 0) - 1 AS rev_yoy,
    CAST(sum(revenue) OVER (PARTITION BY region, year(month) ORDER BY month) AS DOUBLE) AS ytd_revenue
FROM totals"""

SALES_PRICE_VOLUME_MIX_SQL = """
WITH lines AS (
    SELECT r_name AS region, year(o_orderdate) AS year, l_partkey AS part, CAST(l_quantity AS DOUBLE) AS q,
        l_extendedprice * (1 - CASE WHEN isfinite(l_discount) THEN l_discount ELSE 0 END) AS r
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
      AND isfinite(l_extendedprice)
),
parts AS (SELECT region, year, part, sum(q) AS q, sum(r) AS r FROM lines GROUP BY ALL),
years AS (SELECT region, year, sum(q) AS q, sum(r) AS r FROM lines GROUP BY ALL),
prices AS (
    SELECT a.region, a.year, sum(a.r - a.q * b.r / b.q) AS price_effect
    FROM parts a JOIN parts b ON a.region IS NOT DISTINCT FROM b.region AND a.part = b.part AND b.year = a.year - 1
    GROUP BY ALL
)
SELECT a.region, a.year, a.r AS revenue, b.r AS previous_revenue, (a.q - b.q) * b.r / b.q AS volume_effect,
    coalesce(p.price_effect, 0) AS price_effect,
    a.r - b.r - (a.q - b.q) * b.r / b.q - coalesce(p.price_effect, 0) AS mix_effect
FROM years a JOIN years b ON a.region IS NOT DISTINCT FROM b.region AND b.year = a.year - 1
LEFT JOIN prices p ON p.region IS NOT DISTINCT FROM a.region AND p.year = a.year"""
