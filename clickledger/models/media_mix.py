"""A media mix model that estimates the incremental new users attributable to spend.

A region's daily new users, relative to its average, are modelled as

    region level + country's season and weekday + sum over engines of effect * exposure

where exposure is the Hill saturation of geometrically adstocked spend (Jin et al., "Bayesian
Methods for Media Mix Modeling with Carryover and Shape Effects", 2017). Effects are partially
pooled: all countries are fitted together, and each country's estimate then deviates from the
pooled effect as far as its own data supports.

Spend and users are both recorded by region, so nothing is imputed. However, the estimates are
observational and may be confounded: if budgets were raised in anticipation of demand that changed
faster than the seasonal term can capture, the model attributes that demand to spend.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.functions.measures import safe_divide
from clickledger.functions.periods import before
from clickledger.operators.grouping import sum_by, union_all
from clickledger.operators.least_squares import fit_least_squares
from clickledger.operators.ordering import fill_missing_days
from clickledger.operators.series import REGION_KEYS, aggregate_by_region_day
from clickledger.schemas import DOUBLE, LONG, TEXT, schema
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    MANAGED_ENGINES,
    BusinessRules,
)
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs

# Grid search values: the fraction of an effect that carries over to the next day, and the spend,
# as a multiple of the region's average, that produces half of the maximum effect.
ADSTOCK_RATES = (0.0, 0.3, 0.6, 0.8)
HALF_SATURATIONS = (0.5, 1.0, 2.0)
TRANSFORM_GRID = tuple(product(MANAGED_ENGINES, ADSTOCK_RATES, HALF_SATURATIONS))

# Each country's seasonality and trend form a linear spline with this many evenly spaced knots.
SEASONAL_SEGMENTS = 12

# Prior standard deviation of country effects, as a fraction of the pooled effect.
COUNTRY_PRIOR_STD = 0.5

MEDIA_EFFECTS = schema(
    **dict(
        country=TEXT,
        new_users=LONG,
        baseline_users=DOUBLE,
        engine=TEXT,
        spend_gbp=DOUBLE,
    ),
    **dict(carry_over=DOUBLE, half_saturation=DOUBLE),
    **dict(incremental_users=DOUBLE, standard_error=DOUBLE),
)


@dataclass(frozen=True)
class _CountryStats:
    """Sufficient statistics for one country, of fixed size regardless of its number of regions.

    ``gram`` is the Gram matrix of each transform's exposure followed by relative new users, after
    partialling out region, season and weekday effects. ``exposed`` is each transform's total
    exposure in user-days.
    """

    name: str | None
    new_users: int
    spend: list[float]
    exposed: np.ndarray
    gram: np.ndarray
    free_days: int


def build_region_panel(spend: DataFrame, users: DataFrame) -> DataFrame:
    """Build a gap-filled daily panel of each region's new users and spend by engine.

    ``spend`` and ``users`` are the outputs of ``aggregate_by_region_day``.
    """
    keys = [*REGION_KEYS, "day"]
    cost = F.col("cost").cast("double")
    spend_cols = (
        F.when(F.col("engine") == name, cost).alias(name) for name in MANAGED_ENGINES
    )
    daily = sum_by(union_all([spend.select(*keys, *spend_cols), users]), keys)
    return fill_missing_days(
        daily.fillna(0, [*MANAGED_ENGINES, "new_users"]), REGION_KEYS
    )


def _with_exposures(panel: DataFrame, n_days: int) -> DataFrame:
    """Add the region's ``size`` and a ``terms`` array: all exposures, then relative new users.

    Rows without a region count towards country totals, but have zero size and so no weight in
    the fit.
    """
    region_window = Window.partitionBy(*REGION_KEYS)
    day_window = region_window.orderBy("day")
    engine_decays = product(MANAGED_ENGINES, ADSTOCK_RATES)
    adstock_cols = {pair: f"carried_{i}" for i, pair in enumerate(engine_decays)}

    def scale_by_mean(name: str) -> Column:
        value = F.greatest(name, F.lit(0))
        return F.zeroifnull(safe_divide(value, F.avg(value).over(region_window)))

    has_region = F.isnotnull("country") & F.isnotnull("region_id")
    size = F.when(
        has_region, F.greatest(F.avg("new_users").over(region_window), F.lit(0))
    ).otherwise(0)
    initial_adstock = {
        name: (1 - decay) * scale_by_mean(engine)
        for (engine, decay), name in adstock_cols.items()
    }
    panel = panel.withColumns({"size": size, **initial_adstock})
    # Prefix scan: each step doubles the adstock lookback until it covers the full history.
    for lag in (2**step for step in range(n_days.bit_length())):
        panel = panel.withColumns(
            {
                name: F.col(name) + decay**lag * F.lag(name, lag, 0).over(day_window)
                for (_, decay), name in adstock_cols.items()
            }
        )
    exposures = (
        1 - half_sat / (F.col(adstock_cols[engine, decay]) + half_sat)
        for engine, decay, half_sat in TRANSFORM_GRID
    )
    terms = F.array(*exposures, scale_by_mean("new_users"))
    return panel.withColumn("terms", terms).drop(*adstock_cols.values())


def _aggregate_country_stats(panel: DataFrame) -> list[_CountryStats]:
    """Aggregate the panel into a small Gram matrix and totals for each country."""
    first_day, last_day = panel.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return []
    n_days = (last_day - first_day).days + 1
    n_terms = len(TRANSFORM_GRID) + 1
    scaled_time = F.datediff("day", F.lit(first_day)) * SEASONAL_SEGMENTS / n_days
    seasonal_basis = [
        F.greatest(1 - F.abs(scaled_time - knot), F.lit(0))
        for knot in range(SEASONAL_SEGMENTS)
    ]
    weekday_dummies = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(6)
    ]
    terms = [
        *(F.col("terms")[i] for i in range(n_terms)),
        *seasonal_basis,
        *weekday_dummies,
    ]
    centred = (
        term - F.avg(term).over(Window.partitionBy(*REGION_KEYS)) for term in terms
    )
    features_df = materialize(
        _with_exposures(panel, n_days).withColumn("centred", F.array(*centred))
    )

    def sum_elementwise(expr: str, length: int) -> Column:
        return F.array(*(F.expr(f"sum({expr}[{i}])") for i in range(length)))

    grams = defaultdict(lambda: np.zeros((len(terms), len(terms))))
    by_term = features_df.select("*", F.posexplode("centred")).groupBy("country", "pos")
    for name, term_idx, products in by_term.agg(
        sum_elementwise("size * col * centred", len(terms))
    ).collect():
        grams[name][term_idx] = products

    def build_stats(
        name: str | None, users: int, spend: list, exposure: list, n_obs: int
    ) -> _CountryStats:
        gram = grams[name]
        main_block = gram[:n_terms, :n_terms]
        cross_block = gram[:n_terms, n_terms:]
        residual_gram = (
            main_block
            - cross_block
            @ np.linalg.pinv(gram[n_terms:, n_terms:], 1e-10)
            @ cross_block.T
        )
        return _CountryStats(
            name,
            users,
            spend,
            np.array(exposure),
            residual_gram,
            max(n_obs - len(terms), 0),
        )

    totals = features_df.groupBy("country").agg(
        F.sum("new_users"),
        F.array(*map(F.sum, MANAGED_ENGINES)),
        sum_elementwise("size * terms", len(TRANSFORM_GRID)),
        F.count_if(F.col("size") > 0),
    )
    return [build_stats(*row) for row in totals.collect()]


def _fit_pooled_effects(gram: np.ndarray) -> tuple[list[int], np.ndarray, float]:
    """Return each engine's best transform and non-negative effect, and the residual error."""
    engine_grids = (
        np.arange(len(TRANSFORM_GRID)).reshape(len(MANAGED_ENGINES), -1).tolist()
    )
    fits = []
    for candidate in product(*([None, *grid] for grid in engine_grids)):
        active = [idx for idx in candidate if idx is not None]
        coefs, rss = (
            fit_least_squares(gram, len(TRANSFORM_GRID), active)
            if active
            else (np.ones(0), gram[-1, -1])
        )
        if (coefs > 0).all():
            fits.append((rss, candidate, dict(zip(active, coefs))))
    rss, candidate, effects = min(fits, key=lambda fit: fit[0])
    # An engine with no effect still needs a standard error, so use its mid-grid transform.
    transform_ids = [
        grid[len(grid) // 2] if idx is None else idx
        for idx, grid in zip(candidate, engine_grids)
    ]
    return transform_ids, np.array([effects.get(idx, 0.0) for idx in candidate]), rss


def incremental_users(panel: DataFrame) -> DataFrame:
    """Estimate incremental users per country and engine from ``build_region_panel`` output.

    All users and spend are included, under a null country where it is missing. ``baseline_users``
    are the country's new users not attributed to any engine. ``standard_error`` applies to
    ``incremental_users``, conditional on the selected transform and assuming independent daily
    errors.
    """
    countries = _aggregate_country_stats(materialize(panel))
    pooled_gram = sum(
        (country.gram for country in countries),
        np.zeros((len(TRANSFORM_GRID) + 1,) * 2),
    )
    transform_ids, pooled_effects, rss = _fit_pooled_effects(pooled_gram)
    noise_var = max(rss, 1e-12) / max(
        sum(country.free_days for country in countries), 1
    )
    selected = np.ix_(transform_ids, transform_ids)
    prior_cov = np.diag(
        (COUNTRY_PRIOR_STD * pooled_effects) ** 2
    ) + noise_var * np.linalg.pinv(pooled_gram[selected], 1e-10)

    rows = []
    for country in countries:
        gram = country.gram[selected]
        posterior_cov = np.linalg.solve(
            np.eye(len(transform_ids)) + prior_cov @ gram / noise_var, prior_cov
        )
        effects = (
            pooled_effects
            + posterior_cov
            @ (country.gram[transform_ids, -1] - gram @ pooled_effects)
            / noise_var
        )
        incremental = (
            np.maximum(effects, 0)
            * (pooled_effects > 0)
            * country.exposed[transform_ids]
        )
        std_errors = (
            np.sqrt(np.abs(np.diag(posterior_cov))) * country.exposed[transform_ids]
        )
        country_values = (
            country.name,
            country.new_users,
            country.new_users - incremental.sum(),
        )
        for i, (engine, *params) in enumerate(
            TRANSFORM_GRID[idx] for idx in transform_ids
        ):
            engine_values = (
                engine,
                country.spend[i],
                *(params if pooled_effects[i] else (None, None)),
            )
            rows.append(
                dict(
                    zip(
                        MEDIA_EFFECTS.names,
                        (
                            *country_values,
                            *engine_values,
                            incremental[i],
                            std_errors[i],
                        ),
                    )
                )
            )
    effects_df = panel.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(MEDIA_EFFECTS))
    )
    return effects_df.withColumn(
        "cost_per_incremental_user", safe_divide("spend_gbp", "incremental_users")
    )


def media_mix_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Estimate the incremental new users from each engine's spend in each country."""
    tables = map(
        Inputs(spark, data_dir).read, ("region_spend", "region_users", "fx_rates")
    )
    return incremental_users(
        build_region_panel(*aggregate_by_region_day(*tables, before(run_date), rules))
    )
