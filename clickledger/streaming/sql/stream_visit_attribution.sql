SELECT day, device, engine, account_name, campaign_name, adgroup_name, count(*) AS mnu FROM ${attributed_visits} GROUP BY ALL
