WITH staged AS (
    SELECT 'adgroup' AS feed, * FROM adgroup_stage
    UNION ALL BY NAME SELECT 'slot' AS feed, * FROM slot_stage
    UNION ALL BY NAME SELECT 'quality' AS feed, * FROM quality_stage
)
SELECT feed, day, engine, account, campaign, adgroup, campaign_id, adgroup_id, device, slot, impressions, clicks,
    avg_pos, position, wqs, conversions,
    if(s.currency = 'USD', round(cost::DECIMAL(24, 6) * rate, 6), cost)::DECIMAL(18, 6) AS cost_gbp,
    impression_share, loaded_at
FROM staged s LEFT JOIN fx_rates ON from_currency_id = 3
QUALIFY rank() OVER (PARTITION BY feed, engine, account, day ORDER BY loaded_at DESC) = 1
