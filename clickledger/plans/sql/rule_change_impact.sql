-- The proposal is stated as a change to the inputs: euros arrive converted, and two countries stand in for others.
WITH converted AS (
    SELECT s.* REPLACE (if(s.currency = 'EUR', round(cost::DECIMAL(24, 6) * rate, 6), cost)::DECIMAL(18, 6) AS cost)
    FROM adgroup_stage s LEFT JOIN fx_rates ON from_currency_id = 1
), moved AS (
    SELECT * REPLACE (coalesce(MAP {'CAN': 'JPN', 'IRL': 'GBR'}[cntry_first_address], cntry_first_address) AS cntry_first_address)
    FROM first_visits
), proposed AS (
    WITH adgroup_stage AS (FROM converted), first_visits AS (FROM moved)
    SELECT * FROM ${campaign_ltv}
)
SELECT b.engine, b.account, b.campaign, b.device, b.cost_gbp AS cost_gbp_before, a.cost_gbp AS cost_gbp_after,
    b.new_users AS new_users_before, a.new_users AS new_users_after, b.ltr12 AS ltr12_before, a.ltr12 AS ltr12_after
FROM ${campaign_ltv} b
JOIN proposed a ON a.engine = b.engine AND a.device = b.device
    AND a.account IS NOT DISTINCT FROM b.account AND a.campaign IS NOT DISTINCT FROM b.campaign
WHERE a.cost_gbp IS DISTINCT FROM b.cost_gbp OR a.new_users IS DISTINCT FROM b.new_users OR a.ltr12 IS DISTINCT FROM b.ltr12
