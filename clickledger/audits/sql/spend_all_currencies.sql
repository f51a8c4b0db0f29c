WITH monthly AS (
    SELECT date_trunc('month', day)::DATE AS month, engine, account, currency,
        ifnull(sum(cost), 0) AS cost_local, ifnull(sum(cost_gbp), 0) AS reported_gbp
    FROM ${current_stage}
    GROUP BY ALL
), rates AS (
    SELECT DISTINCT ON (currency) currency, rate FROM fx_rates ORDER BY from_currency_id
)
SELECT *, round(cost_local * rate, 6)::DECIMAL(38, 6) AS converted_gbp, reported_gbp - converted_gbp AS overstated_gbp
FROM monthly LEFT JOIN rates USING (currency)
