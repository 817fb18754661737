"""Run parameters.

Results depend on these values and never on the wall clock, so a re-run on the
same inputs reproduces the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The four metrics that reviewed overrides may correct, in output order.
METRICS = ("revenue", "arr", "gross_churn_pct", "headcount")

# Currencies a submission may carry after cleansing.
ACCEPTED_CURRENCIES = ("GBP", "EUR", "USD", "SEK")

# Company lifecycle states in the master.
ACCEPTED_COMPANY_STATUSES = ("Active", "Exited")

# Reporting statuses of an expected company-month, in precedence order.
REPORTING_STATUSES = (
    "reported_under_query",
    "reported_not_convertible",
    "reported",
    "not_expected",
    "not_yet_reported",
    "missing",
)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class Params:
    """Reporting parameters with the product defaults."""

    history_start: dt.date = field(default_factory=lambda: _date("2024-09-01"))
    as_of_date: dt.date = field(default_factory=lambda: _date("2026-09-10"))
    submission_due_days: int = 10
    churn_pct_min: float = 0.1
    churn_pct_max: float = 10.0
    outlier_multiple: float = 3.0
    target_currency: str = "GBP"
    median_window: int = 12
    ltm_months: int = 12
    rate_move_limit: float = 0.10
    reconcile_abs_tol: float = 0.01
    reconcile_rel_tol: float = 1e-9
    freshness_days: int = 12

    def with_(self, **changes) -> "Params":
        """A copy with some values changed (dates may be given as ISO text)."""
        for key in ("history_start", "as_of_date"):
            if isinstance(changes.get(key), str):
                changes[key] = _date(changes[key])
        return replace(self, **changes)

    @property
    def last_complete_month(self) -> dt.date:
        """First day of the month before the as-of month."""
        first = self.as_of_date.replace(day=1)
        return (first - dt.timedelta(days=1)).replace(day=1)


DEFAULT = Params()
