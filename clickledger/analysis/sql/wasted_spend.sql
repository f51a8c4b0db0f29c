WITH spend AS (
    SELECT engine, campaign_id, adgroup_id, ifnull(sum(clicks), 0)::BIGINT AS clicks, sum(cost_gbp) AS cost_gbp,
        count(DISTINCT day) AS active_days
    FROM ${load_adgroup_facts}
    WHERE day BETWEEN DATE '2018-02-15' AND DATE '2018-03-30' AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, count(DISTINCT t.user_id) AS assisted_users
FROM spend s
LEFT JOIN (FROM ${attributed_touches} WHERE day >= DATE '2018-02-15') t
    ON t.engine = s.engine AND t.campaign_id = s.campaign_id AND s.adgroup_id IN (0, t.adgroup_id)
WHERE s.cost_gbp > 0
GROUP BY ALL
HAVING count(*) FILTER (t.first_paid_touch > 0) = 0
