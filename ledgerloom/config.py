"""The account-role configuration: the only domain knowledge the P&L needs.

Accounts map to the roles revenue, COGS or OpEx by exact, case-sensitive
match; any other account (``Interest``, ``revenue``, ``Revenue ``) has no role
and adds nothing to the P&L, though its month still appears. The mapping is a
table of any size (``account_roles``), joined by account once the ledger is
reduced to sums per account. Spark broadcasts it where its size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVENUE = "revenue"
COGS = "cogs"
OPEX = "opex"
ROLES = (REVENUE, COGS, OPEX)

# The standard chart of P&L accounts: (account, role, statement line order).
DEFAULT_ROLES = (
    ("Revenue", REVENUE, 1),
    ("COGS", COGS, 2),
    ("Sales & Marketing", OPEX, 3),
    ("G&A", OPEX, 4),
    ("R&D", OPEX, 5),
)


@dataclass(frozen=True)
class AccountRoles:
    """Account -> (role, line order): the given ``table``, or else the ``entries``."""

    entries: tuple[tuple[str, str, int], ...] = DEFAULT_ROLES
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, roles: DataFrame) -> "AccountRoles":
        """Use a table shaped like ``account_roles`` (account, role, line_order).

        An account listed more than once has the first of its roles by name.
        """
        first = roles.groupBy("account").agg(F.min(F.struct("role", "line_order")).alias("_first"))
        return cls((), first.where("account IS NOT NULL").select("account", "_first.role", "_first.line_order"))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row (account, role, line_order) per account with a role."""
        if self.table is not None:
            return self.table
        rows = [F.struct(F.lit(a).alias("account"), F.lit(r).alias("role"), F.lit(n).alias("line_order"))
                for a, r, n in self.entries]
        return spark.range(1).select(F.inline(F.array(*rows)))

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``role`` and ``line_order`` by exact account match, NULL for accounts without a role."""
        return rows.join(self.frame(rows.sparkSession), "account", "left")
