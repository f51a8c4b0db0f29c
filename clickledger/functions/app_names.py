"""Account and campaign names for app installs, which must be derived from country and platform."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from clickledger.functions.columns import first_match


@dataclass(frozen=True)
class AppRegion:
    """A regional app account. A region with no countries is the fallback for unmatched ones."""

    code: str
    countries: tuple[str, ...] = ()
    noun: str = "Campaign"
    language: str = "English"

    def account_name(self) -> str:
        return f"{self.code} | Consumer | Universal App {self.noun} | {self.language}"

    def campaign_name(self, os_name: str) -> str:
        return f"{self.code} | Consumer | {os_name} Universal App Campaign | {self.language}"

    def serves(self, country: Column) -> Column:
        return country.isin(*self.countries) if self.countries else country.isNotNull()


# Regional app accounts and the ISO-3 country codes each one serves.
APP_REGIONS = (
    AppRegion("AU", ("AUS",)),
    AppRegion("UK", ("GBR",), noun="Campaigns"),
    AppRegion("BR", ("BRA",), language="Portuguese"),
    AppRegion("US", ("USA", "CAN"), noun="Campaigns"),
    AppRegion("All", ("JPN", "HKG", "NZL", "SGP")),
    AppRegion("EU"),
)

# Operating system for each signup platform that has an app campaign.
APP_OS_BY_PLATFORM = {"iOS App": "iOS", "Android App": "Android"}


def apply_region_overrides(overrides: Mapping[str, str]) -> tuple[AppRegion, ...]:
    """Return ``APP_REGIONS`` with the given country-to-region-code overrides taking precedence."""
    by_code = {region.code: region for region in APP_REGIONS}
    if unknown_codes := set(overrides.values()) - set(by_code):
        raise ValueError(
            f"There is no app region {min(unknown_codes)}; there are {', '.join(by_code)}"
        )
    override_regions = (
        replace(by_code[code], countries=(country,))
        for country, code in overrides.items()
    )
    return (*override_regions, *APP_REGIONS)


def _get_name_by_region(
    country: Column,
    regions: Sequence[AppRegion],
    get_name: Callable[[AppRegion], Column | str],
) -> Column:
    return first_match((region.serves(country), get_name(region)) for region in regions)


def app_account_name(
    country: Column, regions: Sequence[AppRegion] = APP_REGIONS
) -> Column:
    """Return the app account name for a country, or null if the country is null."""
    return _get_name_by_region(country, regions, AppRegion.account_name)


def app_campaign_name(
    country: Column, platform: Column, regions: Sequence[AppRegion] = APP_REGIONS
) -> Column:
    """Return the app campaign name for a country and platform, or null for non-app platforms."""

    def get_campaign_name(region: AppRegion) -> Column:
        return first_match(
            (platform == app, region.campaign_name(os_name))
            for app, os_name in APP_OS_BY_PLATFORM.items()
        )

    return _get_name_by_region(country, regions, get_campaign_name)
