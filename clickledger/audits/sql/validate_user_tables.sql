WITH visits AS (
    SELECT id_user AS user_id, count(*) AS n, min(first_successful_payment_transferred) AS paid FROM first_visits GROUP BY ALL
), profiles AS (
    SELECT user_id, count(*) AS n, min(transfer_date) AS paid FROM user_meta GROUP BY ALL
), touched AS (
    SELECT user_id, count(*) AS n FROM touches WHERE user_id IS NOT NULL GROUP BY ALL
), issues AS (
    SELECT user_id, 'repeated_visit' AS issue FROM visits WHERE n > 1
    UNION SELECT user_id, 'repeated_meta' FROM profiles WHERE n > 1
    UNION SELECT user_id, 'missing_visit' FROM touched ANTI JOIN visits USING (user_id)
    UNION SELECT user_id, 'missing_meta' FROM touched ANTI JOIN profiles USING (user_id)
    UNION SELECT user_id, 'payment_mismatch' FROM visits v JOIN profiles p USING (user_id) WHERE v.paid IS DISTINCT FROM p.paid
    UNION SELECT id_user, 'paid_before_signup' FROM first_visits WHERE first_successful_payment_transferred < date_user_created
)
SELECT user_id, issue, ifnull(n, 0) AS n_touches FROM issues LEFT JOIN touched USING (user_id)
