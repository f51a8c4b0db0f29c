-- Every staged ad-group row with its cost in GBP.
SELECT s.*, if(s.currency = 'USD', round(s.cost::DECIMAL(24, 6) * fx.rate, 6), s.cost)::DECIMAL(18, 6) AS cost_gbp
FROM adgroup_stage s LEFT JOIN fx_rates fx ON fx.from_currency_id = 3
