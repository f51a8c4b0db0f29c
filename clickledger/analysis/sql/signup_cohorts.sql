WITH members AS (
    SELECT engine, date_trunc('week', min(date_user_created))::DATE AS signup_week,
        (epoch_us(min(first_successful_payment_transferred)) - epoch_us(min(date_user_created))) / 3600e6 AS hours
    FROM ${tracked_visits}
    WHERE date_user_created IS NOT NULL
    GROUP BY id_user, engine
)
SELECT signup_week, engine, count(*) AS n_users, count(hours) AS n_payers, count(*) FILTER (hours <= 24) AS paid_1d,
    count(*) FILTER (hours <= 240) AS paid_10d, count(*) FILTER (hours <= 1080) AS paid_45d,
    median(if(hours < 0, 0, hours)) AS median_lag_hours
FROM members
GROUP BY ALL
