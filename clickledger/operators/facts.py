"""Build fact tables from staged loads: currency conversion to GBP and restatement rules."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.periods import to_day
from clickledger.operators.cleaning import with_country_codes
from clickledger.operators.joins import broadcast_if_small, join_lookup
from clickledger.settings import CURRENT_RULES, RESTATEMENT_DAYS, BusinessRules

# A load overwrites whole slices. A slice is all rows for one account on one day.
SLICE_KEYS = ("engine", "account", "day")


def convert_currency(
    rows: DataFrame,
    fx_rates: DataFrame,
    rules: BusinessRules = CURRENT_RULES,
    output_col: str = "cost_gbp",
) -> DataFrame:
    """Write ``cost`` to ``output_col``, converting the currencies in ``rules`` at the latest rate.

    Other currencies pass through unchanged. A missing rate yields null; duplicate rates raise.
    """
    cost = F.col("cost")
    for currency, currency_id in rules.currencies.items():
        rate = (
            fx_rates.filter(F.col("from_currency_id") == currency_id)
            .select("rate")
            .scalar()
        )
        converted = (F.col("cost") * rate).cast(schemas.AMOUNT)
        cost = F.when(F.col("currency") == currency, converted).otherwise(cost)
    return rows.withColumn(output_col, cost)


def to_adgroup_facts(
    staged: DataFrame, fx_rates: DataFrame, rules: BusinessRules = CURRENT_RULES
) -> DataFrame:
    """Convert staged ad-group rows to facts, retaining ``loaded_at``."""
    return convert_currency(staged, fx_rates, rules).drop("cost", "currency")


def to_slot_facts(
    staged: DataFrame, fx_rates: DataFrame, rules: BusinessRules = CURRENT_RULES
) -> DataFrame:
    """Convert staged slot rows to facts, retaining ``loaded_at``."""
    return convert_currency(staged, fx_rates, rules, "cost").drop("currency")


def to_geo_facts(
    staged: DataFrame,
    fx_rates: DataFrame,
    geo_codes: DataFrame,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Convert staged geo rows to the fact schema, with both ISO country codes."""
    enriched = with_country_codes(staged.drop("country_code"), geo_codes)
    facts = enriched.withColumnsRenamed({"country_code": "code2", "iso_3": "code3"})
    return convert_currency(facts, fx_rates, rules).select(*schemas.GEO_FACTS.names)


def latest_loads(
    rows: DataFrame, keys: tuple[str, ...] = SLICE_KEYS, loaded_at: str = "loaded_at"
) -> DataFrame:
    """Keep all rows from the latest load of each slice.

    The slice list is computed eagerly, and ``rows`` is only shuffled if that list is too large to
    broadcast. A window would shuffle every row and put an account's whole day into one task.
    """
    # Join on one struct key; separate keys trigger a rescan for runtime filters that prune nothing.
    load_key = F.struct(*keys, loaded_at).alias("_load")
    latest = broadcast_if_small(
        rows.groupBy(*keys).agg(F.max(loaded_at).alias(loaded_at))
    )
    return (
        rows.select("*", load_key)
        .join(latest.select(load_key), "_load", "semi")
        .drop("_load")
    )


def with_row_hash(staged: DataFrame) -> DataFrame:
    """Add a ``digest`` hash that still identifies each staged row after currency conversion."""
    hash_inputs = (f"`{name}`, `{name}` IS NULL" for name in sorted(staged.columns))
    return staged.withColumn("digest", F.expr(f"xxhash64({', '.join(hash_inputs)})"))


def merge_staged_rows(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge both sides, taking each row's copies from the side with more, flagged by ``is_stored``.

    Stored rows win ties, so a redelivered load adds no duplicates and keeps its original exchange
    rate. A load that is delivered in parts loses no rows.
    """
    combined = stored.withColumn("is_stored", F.lit(True))
    combined = combined.unionByName(staged.withColumn("is_stored", F.lit(False)))
    keys = ["day", "loaded_at", "digest"]
    preferred_sides = combined.groupBy(*keys).agg(
        F.expr("2 * count_if(is_stored) >= count(*) AS is_stored")
    )
    return join_lookup(combined, preferred_sides, [*keys, "is_stored"], "semi")


def replace_window(
    stored: DataFrame, incoming: DataFrame, in_window: Column
) -> DataFrame:
    """Drop the stored rows matching ``in_window``, then append all incoming rows."""
    return stored.filter(~in_window.eqNullSafe(True)).unionByName(incoming)


def _build_load_calendar(df: DataFrame) -> DataFrame:
    """Return each load day with its last load time and the next load day. Collects one row per day."""
    load_days = df.groupBy("load_day").agg(F.max("loaded_at").alias("last_of_day"))
    calendar = load_days.toArrow().sort_by("load_day")
    next_load_days = pa.array(
        [*calendar["load_day"].to_pylist(), None][1:], pa.date32()
    )
    return df.sparkSession.createDataFrame(
        calendar.append_column("next_load_day", next_load_days)
    )


def apply_trailing_window_overwrites(
    rows: DataFrame, days: int = RESTATEMENT_DAYS
) -> DataFrame:
    """Return the rows that remain after each load in turn overwrites its trailing ``days``.

    Loads are not replayed. The next load's window starts earliest of all later loads, so it alone
    determines whether a row is retained.
    """
    with_load_day = rows.withColumn("load_day", to_day("loaded_at"))
    calendar = _build_load_calendar(with_load_day)
    is_last_of_day = F.col("loaded_at") == F.col("last_of_day")
    next_load = F.when(is_last_of_day, F.col("next_load_day")).otherwise(
        F.col("load_day")
    )
    is_retained = next_load.isNull() | (F.col("day") < F.date_sub(next_load, days))
    return join_lookup(
        with_load_day, calendar, ["load_day"], "semi", condition=is_retained
    ).drop("load_day")
