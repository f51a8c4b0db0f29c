WITH names AS (SELECT * FROM ${element_names} WHERE account_name IS NOT NULL)
SELECT engine, f.campaign_id, f.adgroup_id, min(day) AS first_day, max(day) AS last_day, ifnull(sum(cost_gbp), 0) AS cost_gbp
FROM ${load_adgroup_facts} f
ANTI JOIN names n ON n.campaign_id = f.campaign_id
    AND if(f.adgroup_id = 0, n.kind = 'app', n.feed = f.engine AND n.adgroup_id = f.adgroup_id)
WHERE f.campaign_id IS NOT NULL AND f.adgroup_id IS NOT NULL
GROUP BY ALL
