WITH sums AS (
    SELECT engine, campaign_id, ifnull(sum(cost_gbp), 0) AS cost_gbp, ifnull(sum(first_paid_touch), 0) AS new_users,
        ifnull(sum(first_paid_touch * business), 0) AS business_users, ifnull(sum(first_paid_touch * ltv_12m), 0) AS weighted_ltv
    FROM (FROM ${load_adgroup_facts} UNION ALL BY NAME FROM ${attributed_touches} WHERE first_paid_touch > 0)
    WHERE day BETWEEN DATE '2018-02-15' AND DATE '2018-03-30' AND engine IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, cost_gbp / nullif(new_users, 0) AS cost_per_user, weighted_ltv / nullif(cost_gbp, 0) AS payback FROM sums
