SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, engine, slot, impressions, clicks,
    if(s.currency = 'USD', round(cost::DECIMAL(24, 6) * rate, 6), cost)::DECIMAL(18, 6) AS cost, conversions, position
FROM slot_stage s LEFT JOIN fx_rates ON from_currency_id = 3
QUALIFY rank() OVER (PARTITION BY engine, account, day ORDER BY loaded_at DESC) = 1
