WITH lines AS (
    SELECT month, depth, if(depth > 0, engine, NULL) AS engine, if(depth > 1, account, NULL) AS account,
        if(depth > 2, campaign, NULL) AS campaign, if(depth > 3, adgroup, NULL) AS adgroup,
        ifnull(sum(COLUMNS(['impressions', 'clicks'])), 0)::BIGINT, ifnull(sum(COLUMNS(['conversions', 'cost_gbp'])), 0)
    FROM (SELECT *, date_trunc('month', day)::DATE AS month, unnest([0, 1, 2, 3, 4]) AS depth FROM ${load_adgroup_facts})
    GROUP BY ALL
)
SELECT *, if(depth > 0, cost_gbp::DOUBLE / nullif(sum(cost_gbp) OVER siblings, 0), NULL) AS parent_share,
    (rank() OVER (siblings ORDER BY cost_gbp DESC))::INTEGER AS cost_rank
FROM lines
WINDOW siblings AS (PARTITION BY month, depth, [engine, account, campaign][:depth - 1])
