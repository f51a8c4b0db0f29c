"""Label standardization shared by the feeds and the user tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.columns import first_match
from clickledger.functions.text import has

UNKNOWN = "UNKNOWN"
TOP_SLOT = "Top"

# Maps Bing device labels to their Google equivalents.
BING_TO_GOOGLE_DEVICE = {
    "Computer": "Computers",
    "Tablet": "Tablets with full browsers",
    "Smartphone": "Mobile devices with full browsers",
}

CHANNELS = (
    "cpc",
    "organic",
    "direct",
    "referral",
    "email",
    "social",
    "display",
    "other",
)


def standardize_device(device: Column) -> Column:
    """Map a Bing device label to its Google equivalent."""
    return first_match(
        ((device == old, new) for old, new in BING_TO_GOOGLE_DEVICE.items()), "Other"
    )


def classify_device(device: Column) -> Column:
    """Classify an ad network's device label as Mobile or Computers; tablets count as Computers."""
    return F.when(has(device, "mobile"), "Mobile").otherwise("Computers")


def classify_platform(platform: Column) -> Column:
    """Classify a user's signup platform as Mobile or Computers."""
    return F.when(has(platform, "app", "mobile"), "Mobile").otherwise("Computers")


def classify_slot(slot: Column) -> Column:
    """Classify an ad slot on the results page as Top or Other. Matching is case-sensitive."""
    return F.when(slot.contains(TOP_SLOT), TOP_SLOT).otherwise("Other")


def business_flag(profile_type: Column) -> Column:
    """Return 1 for a business profile and 0 otherwise."""
    return F.when(profile_type == "business", 1).otherwise(0)


def channel(medium: Column) -> Column:
    """Map a touch's medium to one of the marketing channels in ``CHANNELS``."""
    return F.when(medium.isin(*CHANNELS), medium).otherwise("other")


def fill_unknown(col_name: str) -> Column:
    """Replace nulls in a string column with ``UNKNOWN``."""
    return F.coalesce(col_name, F.lit(UNKNOWN))
