WITH spend AS (
    SELECT date_trunc('month', month)::DATE AS month, ifnull(code3, 'UNKNOWN') AS country, sum(clicks) AS n, sum(cost_gbp) AS cost
    FROM ${load_geo_facts} GROUP BY ALL
), users AS (
    SELECT date_trunc('month', day)::DATE AS month, ifnull(profile_country, 'UNKNOWN') AS country, sum(first_paid_touch) AS credit
    FROM ${attributed_touches} WHERE engine = 'google' AND first_paid_touch > 0 GROUP BY ALL
)
SELECT month, country, ifnull(n, 0)::BIGINT AS clicks, ifnull(cost, 0) AS cost_gbp, ifnull(credit, 0) AS new_users,
    cost_gbp / credit AS cost_per_user
FROM spend FULL JOIN users USING (month, country)
WHERE month IN (SELECT month FROM spend)
