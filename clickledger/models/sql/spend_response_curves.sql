SELECT engine, campaign_id, count(*) AS n_days, regr_intercept(ln(clicks), ln(cost_gbp)) AS intercept,
    regr_slope(ln(clicks), ln(cost_gbp)) AS elasticity, regr_r2(ln(clicks), ln(cost_gbp)) AS r_squared
FROM ${campaign_days}
WHERE day <= DATE '2018-03-30' AND clicks > 0 AND cost_gbp > 0
GROUP BY ALL
HAVING n_days >= 14 AND count(DISTINCT clicks) > 1 AND count(DISTINCT cost_gbp) > 1
