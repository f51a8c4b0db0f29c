SELECT engine, account, campaign, device, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost_gbp, sum(conversions) AS conversions
FROM ${daily_spend}
WHERE day >= DATE '2018-02-15'
GROUP BY ALL
