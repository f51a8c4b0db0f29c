SELECT day, device, engine, account_name AS account, campaign_name AS campaign, adgroup_name AS adgroup, count(*) AS mnu
FROM ${attributed_visits}
WHERE day < DATE '2018-03-31'
GROUP BY ALL
