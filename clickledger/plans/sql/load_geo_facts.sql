SELECT month, c.country_code AS code2, c.iso_3 AS code3, account, campaign, adgroup, campaign_id, adgroup_id, clicks, conversions,
    if(s.currency = 'USD', round(cost::DECIMAL(24, 6) * rate, 6), cost)::DECIMAL(18, 6) AS cost_gbp, engine
FROM ${ingest_geo} s LEFT JOIN geo_codes c USING (country_id) LEFT JOIN fx_rates ON from_currency_id = 3
