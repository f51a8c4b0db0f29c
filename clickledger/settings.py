"""Business defaults. Jobs take these as arguments and never read the system clock."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Default for Python callers that omit the run date. The CLI always requires one.
DEFAULT_RUN_DATE = date(2018, 3, 31)

# Lookback windows, in days before the run date.
RESTATEMENT_DAYS = 7
ATTRIBUTION_DAYS = 10
VALUE_REPORT_DAYS = 45
SUMMARY_DAYS = 60

# Date range of the app-campaign spend that predates the regular feed.
APP_BACKFILL_FIRST_DAY = date(2017, 11, 1)
APP_BACKFILL_LAST_DAY = date(2018, 1, 21)

# The name lookup is retried for unmatched users only if they paid on or after this date.
NAME_REPAIR_SINCE = date(2018, 3, 1)

# Engines whose accounts are exported and therefore have spend and name data.
MANAGED_ENGINES = ("google", "bing")


@dataclass(frozen=True)
class BusinessRules:
    """Business rules for currency conversion and app region assignment.

    ``currencies`` maps each billing currency that is converted to GBP to its ID in ``fx_rates``.
    ``app_regions`` maps ISO-3 country codes to app region codes, overriding the default region.
    """

    currencies: Mapping[str, int] = field(default_factory=lambda: {"USD": 3})
    app_regions: Mapping[str, str] = field(default_factory=dict)


CURRENT_RULES = BusinessRules()
