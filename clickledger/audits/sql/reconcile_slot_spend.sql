WITH a AS (
    SELECT engine, account, day, campaign_id, adgroup_id, ifnull(sum(cost_gbp), 0) AS adgroup_cost
    FROM ${load_adgroup_facts} WHERE account IS NOT NULL GROUP BY ALL
), s AS (
    SELECT engine, account, day, campaign_id, adgroup_id, ifnull(sum(cost), 0) AS slot_cost
    FROM ${load_slot_facts} GROUP BY ALL
), paired AS (
    SELECT engine, account, day, campaign_id, adgroup_id, max(adgroup_cost) AS adgroup_cost, max(slot_cost) AS slot_cost
    FROM (FROM a UNION ALL BY NAME FROM s)
    SEMI JOIN a USING (engine, account, day)
    SEMI JOIN s USING (engine, account, day)
    GROUP BY ALL
)
SELECT *, if(slot_cost IS NULL, 'adgroup_only', if(adgroup_cost IS NULL, 'slot_only', 'differs')) AS status
FROM paired
WHERE ifnull(100 * abs(adgroup_cost - slot_cost) > abs(adgroup_cost), true)
