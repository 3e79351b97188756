"""Business rule defaults. Every job that uses one also accepts it as an argument."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

# End of the reporting period. Built-in queries run as of this time so that their output is reproducible.
PERIOD_CLOSE = datetime(2025, 12, 1)


@dataclass(frozen=True)
class LargeAmountRule:
    """An amount is large if it is at least ``threshold`` and, when set, ``balance_share`` of the sender's balance."""

    threshold: Decimal
    balance_share: Decimal | None = None


LARGE_AT_INTAKE = LargeAmountRule(Decimal(10000))
LARGE_AT_RECONCILIATION = LargeAmountRule(Decimal(20000), Decimal("0.8"))

# Limit and remark written to audit rows. The limit is informational and is not used in the large-amount check.
AUDIT_LIMIT = Decimal(25000)
AUDIT_REMARK = "High value transaction flagged"
