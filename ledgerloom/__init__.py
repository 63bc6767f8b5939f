"""ledgerloom: management reporting on Spark.

Turns transaction ledgers and hand-kept P&L workbooks (decoded to cells) into
monthly company and business-unit P&L, KPIs, budget variance, statements and
data-quality reports, for any number of companies ("entities") and every
reporting month in one pass.

Every operator is a plain function from DataFrames to a DataFrame, so it can
be chained with ``DataFrame.transform`` and is planned by Catalyst.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
