SELECT day, device, ifnull(engine, 'UNKNOWN') AS engine, ifnull(COLUMNS('(.+)_name'), 'UNKNOWN') AS '\1',
    sum(first_paid_touch) AS new_users, sum(business)::BIGINT AS business_users, sum(COLUMNS('_12m'))
FROM ${attributed_touches}
WHERE first_paid_touch > 0
GROUP BY ALL
