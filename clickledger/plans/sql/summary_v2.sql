WITH matched AS (
    SELECT * FROM ${daily_spend}
    LEFT JOIN ${daily_quality} USING (day, device, engine, account, campaign, adgroup)
    LEFT JOIN ${daily_top_slot} USING (day, device, engine, account, campaign, adgroup)
    FULL JOIN ${daily_credited_users} USING (day, device, engine, account, campaign, adgroup)
), filled AS (
    SELECT day, device, engine, account, campaign, adgroup,
        ifnull(COLUMNS(* EXCLUDE (day, device, engine, account, campaign, adgroup)), 0)
    FROM matched
)
SELECT day, engine, account, campaign, adgroup, impressions, clicks, cost, conversions, new_users, wpos, device, wis,
    business_users, impressions_qs, wqs, COLUMNS('top_page_'), COLUMNS('_12m')
FROM filled
WHERE day >= DATE '2018-01-31'
