WITH sums AS (
    SELECT engine, account, campaign, sum(COLUMNS(* EXCLUDE (day, device, engine, account, campaign, adgroup)))
    FROM ${summary_v2}
    GROUP BY ALL
)
SELECT engine, account, campaign, cost, new_users,
    clicks::DOUBLE / nullif(impressions, 0) AS ctr,
    cost::DOUBLE / nullif(clicks, 0) AS cpc,
    cost::DOUBLE / nullif(new_users, 0) AS cost_per_user,
    wpos::DOUBLE / nullif(impressions, 0) AS avg_position,
    wis::DOUBLE / nullif(impressions, 0) AS impression_share,
    wqs::DOUBLE / nullif(impressions_qs, 0) AS quality_score,
    top_page_impressions::DOUBLE / nullif(impressions, 0) AS top_share,
    ltv_12m::DOUBLE / nullif(cost, 0) AS ltv_to_cost
FROM sums
