"""Display rows: the report's front-page cards and unit table as formatted text.

Every figure a reader sees is a column here, formatted in Spark
(``format_number`` rounds half-even from the double value), so printed
reports and dashboards show identical strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import money, percent, sign_class, signed_percent
from ledgerloom.functions.months import label_long


def card_columns() -> list[Column]:
    """The formatted KPI cards of a KPI record that was joined with the entity's name."""
    return [
        F.col("company_name"),
        label_long(F.col("month")).alias("period"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("ebitda")).alias("ebitda"),
        percent(F.col("ebitda_margin")).alias("ebitda_margin"),
        percent(F.col("gross_margin")).alias("gross_margin"),
        signed_percent(F.col("rev_mom")).alias("mom"),
        signed_percent(F.col("rev_yoy")).alias("yoy"),
        signed_percent(F.col("rev_vs_budget")).alias("vs_budget"),
        sign_class(F.col("rev_mom")).alias("mom_class"),
        sign_class(F.col("rev_vs_budget")).alias("budget_class"),
    ]


def management_report_cards(snapshot: DataFrame, entities: DataFrame) -> DataFrame:
    """The formatted KPI cards per entity at its latest month."""
    names = entities.select("entity", "company_name")
    return snapshot.join(names, "entity", "left").select("entity", *card_columns())


def unit_display_rows(unit_pnl: DataFrame) -> DataFrame:
    """The formatted business-unit table, in revenue order."""
    return unit_pnl.select(
        "entity",
        "business_unit",
        "rank",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("ebitda")).alias("ebitda"),
        percent(F.col("ebitda_margin")).alias("ebitda_margin"),
    )
