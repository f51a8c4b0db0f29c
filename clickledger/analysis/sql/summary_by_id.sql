WITH spend AS (
    SELECT day, engine, campaign_id, ifnull(adgroup_id, 0) AS adgroup_id, ifnull(sum(clicks), 0) AS n, ifnull(sum(cost_gbp), 0) AS cost
    FROM ${load_adgroup_facts} GROUP BY ALL
), users AS (
    SELECT day, engine, campaign_id, ifnull(adgroup_id, 0) AS adgroup_id, sum(first_paid_touch) AS credit
    FROM ${attributed_touches} WHERE first_paid_touch > 0 GROUP BY ALL
)
SELECT day, engine, campaign_id, adgroup_id, ifnull(n, 0)::BIGINT AS clicks, ifnull(cost, 0) AS cost_gbp, ifnull(credit, 0) AS new_users,
    if(credit IS NULL, 'spend_only', if(cost IS NULL, 'users_only', 'both')) AS side, cost_gbp / credit AS cost_per_user
FROM spend FULL JOIN users USING (day, engine, campaign_id, adgroup_id)
WHERE day >= DATE '2018-01-31' AND engine IS NOT NULL AND campaign_id IS NOT NULL
