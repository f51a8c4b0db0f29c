-- Spend per identified campaign and day with facts.
SELECT engine, campaign_id, day, ifnull(sum(COLUMNS(['clicks', 'conversions', 'cost_gbp'])), 0)
FROM ${load_adgroup_facts}
WHERE campaign_id IS NOT NULL
GROUP BY ALL
