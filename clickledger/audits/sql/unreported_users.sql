WITH spend AS (
    SELECT * REPLACE (if(contains(lower(device), 'mobile'), 'Mobile', 'Computers') AS device) FROM ${load_adgroup_facts}
), judged AS (
    SELECT day, engine,
        (
            SELECT bool_or(s.device = u.device) FROM spend s
            WHERE s.day = u.day AND s.engine = u.engine
                AND s.account = u.account_name AND s.campaign = u.campaign_name AND s.adgroup = u.adgroup_name
        ) AS on_device,
        EXISTS (
            FROM spend s
            WHERE s.day = u.day AND s.engine = u.engine AND s.campaign_id = u.campaign_id AND s.adgroup_id = u.adgroup_id
        ) AS by_ids,
        account_name || campaign_name || adgroup_name IS NULL AS lacks_name
    FROM ${attributed_visits} u
    WHERE day < DATE '2018-03-31'
)
SELECT day, engine, CASE
    WHEN on_device THEN 'reported'
    WHEN NOT on_device THEN 'other_device'
    WHEN by_ids THEN 'other_names'
    WHEN lacks_name THEN 'unnamed'
    ELSE 'no_spend'
END AS outcome, count(*) AS n_users
FROM judged
GROUP BY ALL
