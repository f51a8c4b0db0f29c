SELECT day, engine, account, campaign, adgroup, impressions, clicks, cost, conversions, mnu, wpos, device, wis
FROM ${daily_spend} LEFT JOIN ${daily_new_users} USING (day, device, engine, account, campaign, adgroup)
WHERE day >= DATE '2018-03-22'
