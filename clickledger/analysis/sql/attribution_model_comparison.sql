SELECT ifnull(engine, 'UNKNOWN') AS engine, ifnull(account_name, 'UNKNOWN') AS account, ifnull(campaign_name, 'UNKNOWN') AS campaign,
    sum(first_paid_touch) AS first_paid_users, ifnull(sum(even_weights), 0) AS even_users,
    ifnull(sum(first_team_touch), 0) AS first_team_users, count(DISTINCT user_id) AS touched_users,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (first_paid_touch > 0) AS assisted_users
FROM ${attributed_touches}
GROUP BY ALL
