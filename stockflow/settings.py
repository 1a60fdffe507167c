"""Business settings and the reporting instant.

A business keeps one settings record: its country, currency, approval floor,
retention policy and food-safety evidence. Reports and postings also need an
explicit ``as_of`` instant so that results repeat; ``today`` is its UTC date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

# The close of the books for the bundled history: midnight UTC, 1 July 2026.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)

# Minimum years a record must be kept, by country.
MIN_RETENTION_YEARS = {"NZ": 7, "AU": 5}

# Currency of each supported country.
CURRENCY = {"NZ": "NZD", "AU": "AUD"}


@dataclass(frozen=True)
class Settings:
    """One business's configuration, used as literals in every plan."""

    name: str = "business"
    country: str = "NZ"
    tax_number: str = ""
    retention_years: int = 5
    min_margin_pct: float = 25.0
    food_business: bool = True
    recall_plan_ref: str = ""
    last_mock_recall: dt.date | None = None
    last_backup: dt.date | None = None
    backup_ref: str | None = None
    as_of: dt.datetime = field(default=DEFAULT_AS_OF)

    def __post_init__(self):
        if self.country not in MIN_RETENTION_YEARS:
            raise ValueError(f"unsupported country {self.country!r}")
        as_of = self.as_of
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=UTC)
        object.__setattr__(self, "as_of", as_of.astimezone(UTC))

    @property
    def currency(self) -> str:
        return CURRENCY[self.country]

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def at(self, as_of) -> "Settings":
        """The same business seen at another instant."""
        return replace(self, as_of=as_of)
