SELECT day AS month, country_id, account, campaign, adgroup, campaign_id, adgroup_id, clicks, conversions,
    cost, currency, 'google' AS engine, country_code, exported_at AS loaded_at
FROM ${google_lines} LEFT JOIN geo_codes USING (country_id)
WHERE report = 'google_geo' AND clicks > 0
