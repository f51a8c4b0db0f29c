SELECT month, code3, count(*) AS n_rows, sum(clicks)::BIGINT AS clicks, ifnull(sum(COLUMNS(['conversions', 'cost_gbp'])), 0)
FROM ${load_geo_facts}
GROUP BY ALL
