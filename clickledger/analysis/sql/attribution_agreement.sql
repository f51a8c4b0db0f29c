WITH v1 AS (
    SELECT DISTINCT ON (user_id) user_id, engine, campaign_id, ifnull(engine, 'UNKNOWN') AS label
    FROM ${attributed_visits} WHERE day < DATE '2018-03-31'
    ORDER BY first_successful_payment_transferred, engine NULLS LAST, campaign_id NULLS LAST
), v2 AS (
    SELECT DISTINCT ON (user_id) user_id, engine, campaign_id, ifnull(engine, 'UNKNOWN') AS label
    FROM ${attributed_touches} WHERE first_paid_touch > 0
    ORDER BY first_paid_touch DESC, engine NULLS LAST, campaign_id NULLS LAST
)
SELECT ifnull(v1.label, 'NONE') AS v1_engine, ifnull(v2.label, 'NONE') AS v2_engine, count(*) AS n_users,
    count(*) FILTER (v1.engine = v2.engine AND v1.campaign_id = v2.campaign_id) AS same_campaign
FROM v1 FULL JOIN v2 USING (user_id)
GROUP BY ALL
