"""Extract engines and ids from the tracking strings of first visits and touches.

Ids are extracted in two steps: a rule selects the raw string, then ``parse_id`` casts it to a
number. A malformed string yields null; it never falls through to a later rule.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.columns import first_match
from clickledger.functions.text import has

# Substrings that identify the engine, in order of precedence.
ENGINE_BY_CATEGORY = {
    "google": "google",
    "bing": "bing",
    "mobile app": "google",
    "quora": "quora",
}
URL_ENGINES = ("google", "bing")
ENGINE_BY_SOURCE = {
    "google": "google",
    "bing": "bing",
    "quora": "quora",
    "uac": "google",
}

# Placeholder campaign and ad group id for app campaign installs, which have no ids of their own.
APP_INSTALL_ID = 0

# Ids are encoded as "<campaign>___<ad group>" or as URL parameters.
ID_PAIR_SEPARATOR = "___"
ID_PAIR_PATTERNS = {
    "campaign_id": r"(?<![0-9])([0-9]*+)___",
    "adgroup_id": r"___([0-9]*)",
}
URL_PARAMETERS = {
    "campaign_id": "campaignid",
    "adgroup_id": "adgroupid",
    "creative_id": "creative",
}

ID_FIELDS = tuple(ID_PAIR_PATTERNS)


def extract_url_param(url: Column, name: str) -> Column:
    """Extract the undecoded value of the first ``name=``, even within a longer name; '' if absent."""
    return F.regexp_extract(url, rf"(?s){name}=(.*?)(?:&|{name}=|\z)", 1)


def extract_id_pair(text: Column) -> dict[str, Column]:
    """Extract the digits on each side of the first pair separator, keyed by id field; '' if none."""
    return {
        field: F.regexp_extract(text, pattern, 1)
        for field, pattern in ID_PAIR_PATTERNS.items()
    }


def parse_id(text: Column, strict: bool = False) -> Column:
    """Parse digits as a 64-bit id. Malformed input yields null, or fails the job if ``strict``."""
    parsed_id = F.regexp_substr(text, F.lit(r"\A[0-9]++\z")).try_cast("long")
    if not strict:
        return parsed_id
    parse_error = F.raise_error(F.format_string("Broken tracking id '%s'", text))
    return F.when(text.isNotNull(), F.coalesce(parsed_id, parse_error))


def is_app_source(source: Column) -> Column:
    """Return whether a touch came from an app campaign, which has no ad groups."""
    return has(source, "uac")


def engine_from_visit(category: Column, url: Column) -> Column:
    """Derive the engine from a visit's category, falling back to its URL; null if neither matches."""
    category_rules = [
        (has(category, word), engine) for word, engine in ENGINE_BY_CATEGORY.items()
    ]
    url_rules = [
        (url.rlike(f"(?is)utm.source={engine}"), engine) for engine in URL_ENGINES
    ]
    return first_match(category_rules + url_rules)


def engine_from_source(source: Column) -> Column:
    """Derive the engine from a touch's source, falling back to the source itself."""
    return first_match(
        ((has(source, word), engine) for word, engine in ENGINE_BY_SOURCE.items()),
        source,
    )


def _exclude_quora_id(label: Column, id_value: Column) -> Column:
    """Null out Quora ids, which resemble the managed engines' ids but aren't valid in their lookups."""
    return F.when(has(label, "quora"), None).otherwise(id_value)


def creative_id(category: Column, url: Column) -> Column:
    """Extract the id of the ad that a visit came from."""
    return _exclude_quora_id(
        category, parse_id(extract_url_param(url, URL_PARAMETERS["creative_id"]))
    )


def extract_raw_visit_ids(category: Column, url: Column) -> dict[str, Column]:
    """Extract a visit's raw id strings from the category's id pair, falling back to URL parameters."""
    app_install_id = F.when(category.rlike(r"(?i)\Amobile app"), str(APP_INSTALL_ID))
    raw_ids = {}
    for field, digits in extract_id_pair(category).items():
        param_value = extract_url_param(url, URL_PARAMETERS[field])
        from_pair = F.when(category.contains(ID_PAIR_SEPARATOR), digits)
        from_url = F.when(param_value != "", F.substring_index(param_value, "#", 1))
        raw_ids[field] = _exclude_quora_id(
            category, F.coalesce(from_pair, from_url, app_install_id)
        )
    return raw_ids


def extract_raw_touch_ids(source: Column, campaign: Column) -> dict[str, Column]:
    """Extract a touch's raw id strings. App sources send only the campaign id."""
    separator_pos = F.instr(campaign, ID_PAIR_SEPARATOR)
    padded = F.concat(F.lit(" "), campaign)
    separator_context = F.substring(padded, separator_pos, len(ID_PAIR_SEPARATOR) + 2)
    has_digits = (separator_pos > 0) & separator_context.rlike("[0-9]")
    raw_ids = {
        field: F.when(has_digits, digits)
        for field, digits in extract_id_pair(campaign).items()
    }
    raw_ids["campaign_id"] = F.when(is_app_source(source), campaign).otherwise(
        raw_ids["campaign_id"]
    )
    return {
        field: _exclude_quora_id(campaign, raw_id) for field, raw_id in raw_ids.items()
    }
