WITH journeys AS (
    SELECT user_id, paid_at, list(channel ORDER BY touched_at, channel) AS channels FROM ${journey_touches} GROUP BY ALL
), paths AS (
    SELECT paid_at, array_to_string(list_filter(channels, lambda c, i: c IS DISTINCT FROM channels[i + 1])[-5:], '>') AS path
    FROM journeys
)
SELECT path, count(*) AS n_users, count(paid_at) AS n_payers, count(paid_at) / count(*) AS pay_rate FROM paths GROUP BY path
