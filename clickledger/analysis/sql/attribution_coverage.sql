WITH counts AS (
    SELECT day, engine, CASE
        WHEN account_name IS NOT NULL THEN 'named'
        WHEN campaign_id = 0 THEN 'app_no_country'
        WHEN engine IS NULL OR engine NOT IN ('google', 'bing') THEN 'no_lookup'
        WHEN coalesce(campaign_id, creative_id) IS NULL THEN 'no_ids'
        WHEN campaign_id IS NOT NULL AND adgroup_id IS NULL THEN 'no_adgroup_id'
        ELSE 'lookup_miss'
    END AS outcome, count(*) AS n_rows
    FROM ${attributed_visits}
    WHERE day < DATE '2018-03-31'
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY day, engine) AS share FROM counts
