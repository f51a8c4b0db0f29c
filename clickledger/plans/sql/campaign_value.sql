SELECT engine, account_name AS account, campaign_name AS campaign, device, count(*) AS new_users,
    sum(s.ltr_12m) AS ltr12, sum(r.ltr_12m) AS ltrres12, sum(s.costs_12m) AS costs_12m, sum(r.costs_12m) AS costs_12m_resp
FROM ${attributed_visits}
LEFT JOIN user_ltv s ON s.id_user = user_id AND s.model = 'standard'
LEFT JOIN user_ltv r ON r.id_user = user_id AND r.model = 'responsive'
WHERE day BETWEEN DATE '2018-02-15' AND DATE '2018-03-30'
GROUP BY ALL
