from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.models import forecast, media_mix, response, segments, users
from clickledger.plans.views import Views
from clickledger.schemas import ADGROUP_FACTS, PAID_AT
from clickledger.sources.warehouse import Warehouse
from clickledger.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    run_sql,
    get_sample_dir,
    values,
    write_inputs,
)


def make_adgroups_df(spark, rows):
    rows_with_ids = [
        {"engine": "bing", "campaign_id": 1, "adgroup_id": i, **row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, ADGROUP_FACTS, rows_with_ids)


def test_budgets_match_bisection_on_marginal_returns(spark):
    rng = np.random.default_rng(7)
    scenarios = {
        "spread": [
            *np.exp(rng.normal(2, 1, (300, 2))).round(6),
            (1e-6, 500),
            (1e8, 1e-6),
        ],
        "alike": [(10, 2)] * 5,
        "alone": [(3, 1)],
        "at bounds": [(100, 1000), (200, 0.001)],
    }
    rows = [
        dict(engine=engine, cost_gbp=float(cost), conversions=float(conversions))
        for engine, adgroups in scenarios.items()
        for cost, conversions in [*adgroups, (0, 1), (5, 0)]
    ]
    budgets = response.optimize_budgets(make_adgroups_df(spark, rows)).toPandas()
    for engine, adgroups in scenarios.items():
        actual = budgets[budgets.engine == engine].sort_values("adgroup_id")
        cost, conversions = np.array(adgroups, dtype=float).T
        low, high = 1e-30, 1e30
        for _ in range(200):
            marginal = (low * high) ** 0.5
            optimal = np.clip(
                conversions**2 / (4 * cost * marginal**2), cost / 2, cost * 2
            )
            low, high = (
                (marginal, high) if optimal.sum() > cost.sum() else (low, marginal)
            )
        assert actual.budget_gbp.to_numpy() == pytest.approx(optimal, rel=1e-9)
        assert actual.expected_conversions.to_numpy() == pytest.approx(
            conversions * (optimal / cost) ** 0.5
        )


def compute_within_cluster_sse(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_segments_have_lower_sse_than_quartiles_of_any_rate(spark, warehouse_dir):
    data_dir = get_sample_dir("sf0.01")
    result = segments.adgroup_segments(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).toPandas()
    rates = result[list(segments.RATE_FEATURES)].to_numpy()
    labels = result.segment.to_numpy()
    points = (rates - rates.mean(0)) / rates.std(0)
    centroids = np.array([points[labels == segment].mean(0) for segment in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() >= 0.95
    for rate in points.T:
        quartiles = rate.argsort().argsort() * 4 // len(rate)
        assert compute_within_cluster_sse(points, labels) < compute_within_cluster_sse(
            points, quartiles
        )
    centroid_table = Warehouse(spark, warehouse_dir).table(
        "segment_centres", segments.SEGMENT_CENTROIDS
    )
    assert values(centroid_table.read(), "segment", "n_adgroups") == list(
        enumerate(np.bincount(labels))
    )


def test_identical_adgroups_share_a_segment(spark):
    facts_df = make_adgroups_df(
        spark, [dict(impressions=900, clicks=100, cost_gbp=7)] * 3
    )
    assert values(segments.segment_adgroups(facts_df), "segment") == [(0,)] * 3


def test_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = forecast.forecast_campaign_spend(spark, data_dir).collect()
    campaign_days = run_sql(load_statement("campaign_days"), data_dir).to_pylist()
    daily_spend = {
        (row["engine"], row["campaign_id"], row["day"]): row["cost_gbp"]
        for row in campaign_days
    }
    horizon = [date(2018, 3, 24) + timedelta(offset) for offset in range(7)]
    assert sorted(row[:3] for row in rows) == sorted(
        {
            (*campaign, day)
            for *campaign, spend_day in daily_spend
            if spend_day < horizon[0]
            for day in horizon
        }
    )
    for row in rows:
        assert row.actual_gbp == daily_spend.get(row[:3], 0) and row.forecast_gbp >= 0
        assert row.naive_gbp == daily_spend.get((*row[:2], row.day - timedelta(7)), 0)
    error = sum(abs(row.forecast_gbp - float(row.actual_gbp)) for row in rows)
    assert error < 0.95 * float(
        sum(abs(row.naive_gbp - row.actual_gbp) for row in rows)
    )


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    facts_df = Views(spark, odd_dir).adgroup_facts()
    cutoff_date = date(2018, 3, 23)
    with_future, without_future = (
        forecast.forecast_week(df, cutoff_date).drop("actual_gbp").collect()
        for df in (facts_df, facts_df.where(F.col("day") <= cutoff_date))
    )
    assert_same_rows(with_future, without_future)


def read_recorded_errors(spark, warehouse_dir):
    (errors,) = users.model_errors(Warehouse(spark, warehouse_dir)).read().collect()
    assert (Path(errors.saved_at) / "metadata").is_dir()
    return errors


def test_payment_model_beats_platform_rate_baseline(spark, warehouse_dir):
    data_dir = get_sample_dir("sf0.01")
    scores = users.predict_payment(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).toPandas()
    sql = f"""
        SELECT id_user, min(date_user_created) AS at,
            ifnull(min(creation_platform), '') AS platform,
            ifnull(min({PAID_AT}) <= min(date_user_created) + INTERVAL 10 DAY, false)::INT AS label
        FROM first_visits GROUP BY ALL
    """
    all_users = run_sql(sql, data_dir).to_pandas()
    train_labels = all_users[all_users["at"] < "2018-02-19"].groupby("platform").label
    holdout = all_users[
        (all_users["at"] >= "2018-03-01") & (all_users["at"] < "2018-03-21")
    ]
    scored = holdout.merge(scores, on=["id_user", "label"])
    assert len(scored) == len(scores) == len(holdout)

    baseline = scored.platform.map((train_labels.sum() + 1) / (train_labels.size() + 2))
    loss, baseline_loss = (
        -np.log(np.where(scored.label, p, 1 - p)).mean()
        for p in (scored.probability, baseline)
    )
    assert loss < baseline_loss
    assert read_recorded_errors(spark, warehouse_dir)[-2:] == pytest.approx(
        (loss, baseline_loss)
    )


def test_ltv_model_beats_profile_type_mean_baseline(spark, warehouse_dir):
    data_dir = get_sample_dir("sf0.01")
    scores = users.predict_ltv(spark, data_dir, warehouse_dir=warehouse_dir).toPandas()
    sql = """
        SELECT user_id, min(transfer_date) AS at, max(ltr_12m)::DOUBLE AS ltr,
            ifnull(bool_or(profile_type = 'business'), false) AS business
        FROM user_meta LEFT JOIN user_ltv ON id_user = user_id AND model = 'standard' GROUP BY ALL
    """
    all_users = run_sql(sql, data_dir).to_pandas()
    train_means = (
        all_users[all_users["at"] < "2018-03-01"].groupby("business").ltr.mean()
    )
    holdout = all_users[all_users["at"] >= "2018-03-01"]
    scored = holdout.merge(scores, on="user_id")
    assert (
        len(scored) == len(scores) == len(holdout)
        and np.isfinite(scored.predicted_ltr).all()
    )

    mae, baseline_mae = (
        (scored.ltr - prediction).abs().mean()
        for prediction in (scored.predicted_ltr, scored.business.map(train_means))
    )
    assert mae < baseline_mae
    assert read_recorded_errors(spark, warehouse_dir)[-2:] == pytest.approx(
        (mae, baseline_mae)
    )


def test_predictions_do_not_leak_holdout_labels(spark, odd_dir, data_path):
    probs = dict(
        values(users.predict_payment(spark, odd_dir), "id_user", "probability")
    )
    visits = read_input_rows(odd_dir, "first_visits")
    masked_visits = [
        {**row, PAID_AT: None} if row["id_user"] in probs else row for row in visits
    ]
    rescored_df = users.predict_payment(
        spark, write_inputs(data_path, first_visits=masked_visits)
    )
    assert dict(values(rescored_df, "id_user", "probability")) == pytest.approx(probs)

    revenue = dict(
        values(users.predict_ltv(spark, odd_dir), "user_id", "predicted_ltr")
    )
    masked_ltv = [
        row
        for row in read_input_rows(odd_dir, "user_ltv")
        if row["id_user"] not in revenue
    ]
    profiles = read_input_rows(odd_dir, "user_meta")
    data_dir = write_inputs(
        data_path, first_visits=visits, user_meta=profiles, user_ltv=masked_ltv
    )
    rescored_df = users.predict_ltv(spark, data_dir)
    assert dict(values(rescored_df, "user_id", "predicted_ltr")) == pytest.approx(
        revenue
    )


def test_media_mix_model_recovers_known_effect(spark, data_path):
    """Use synthetic data where Google spend drives new users and Bing spend only follows the trend."""
    rng = np.random.default_rng(8)
    days = np.arange(150)
    spend_rows = []
    user_rows = []
    true_lift = 0
    dates = [date(2017, 10, 1) + timedelta(day) for day in range(150)]
    for region, size in enumerate([3000, 1000, 300, 100, 30]):
        google = (
            size
            * np.repeat(rng.choice([0, 0.5, 1, 3], 30), 5)
            * rng.uniform(0.7, 1.3, 150)
        )
        bing = size * (1 + days / 50) * np.repeat(rng.choice([0, 1, 2], 30), 5)
        adstock = np.convolve(google / google.mean(), 0.4 * 0.6**days)[:150]
        effect = size * 0.8 * adstock / (adstock + 1)
        new_users = rng.poisson(
            size * (1 + days / 300 + 0.2 * (days % 7 == 5)) + effect
        )
        true_lift += effect.sum()
        for day, n, *costs in zip(dates, new_users, google.round(2), bing.round(2)):
            keys = dict(country=str(region % 3), region_id=region, day=day)
            user_rows.append(dict(keys, new_users=n))
            spend_rows += [
                dict(keys, engine=e, cost=c)
                for e, c in zip(("google", "bing"), costs)
                if c
            ]
    data_dir = write_inputs(data_path, region_spend=spend_rows, region_users=user_rows)
    result = media_mix.media_mix_model(spark, data_dir).toPandas()

    lift_by_engine = result.groupby("engine").incremental_users.sum()
    assert lift_by_engine["google"] == pytest.approx(true_lift, rel=0.1)
    assert lift_by_engine["bing"] < 0.05 * true_lift
    assert set(result[result.engine == "google"].carry_over) == {0.6}


def test_media_mix_model_reconciles_with_total_spend_and_users(spark, odd_dir):
    result = media_mix.media_mix_model(spark, odd_dir).toPandas()
    complete_days_sql = "WHERE day < '2018-03-31' GROUP BY 1"
    spend_gbp_sql = "sum(cost * if(currency = 'USD', 0.5, 1))::DOUBLE"
    spend = run_sql(
        f"SELECT engine, {spend_gbp_sql} FROM region_spend {complete_days_sql}", odd_dir
    ).to_pandas()
    assert dict(result.groupby("engine").spend_gbp.sum()) == pytest.approx(
        dict(spend.values)
    )

    sql = f"SELECT ifnull(country, ''), sum(new_users)::DOUBLE FROM region_users {complete_days_sql}"
    by_country = result.groupby(result.country.fillna(""))
    total_users = by_country.baseline_users.first() + by_country.incremental_users.sum()
    assert dict(total_users) == pytest.approx(
        dict(run_sql(sql, odd_dir).to_pandas().values)
    )


def test_media_mix_model_returns_empty_result_without_regions(spark, data_path):
    assert media_mix.media_mix_model(spark, write_inputs(data_path)).isEmpty()
