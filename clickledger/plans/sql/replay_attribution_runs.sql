-- Each run keeps the payments up to the next run's lower bound, and sees only the names loaded by then.
WITH loads AS (SELECT * FROM ad_elements)
(
    WITH ad_elements AS (SELECT * FROM loads WHERE loaded_at::DATE <= DATE '2018-03-17')
    SELECT * EXCLUDE (day, device), DATE '2018-03-17' AS run_date FROM ${attributed_touches}
    WHERE first_successful_payment_transferred > TIMESTAMP '2018-03-07'
        AND first_successful_payment_transferred <= TIMESTAMP '2018-03-14'
) UNION ALL (
    WITH ad_elements AS (SELECT * FROM loads WHERE loaded_at::DATE <= DATE '2018-03-24')
    SELECT * EXCLUDE (day, device), DATE '2018-03-24' FROM ${attributed_touches}
    WHERE first_successful_payment_transferred > TIMESTAMP '2018-03-14'
        AND first_successful_payment_transferred <= TIMESTAMP '2018-03-21'
) UNION ALL (
    WITH ad_elements AS (SELECT * FROM loads WHERE loaded_at::DATE <= DATE '2018-03-31')
    SELECT *, DATE '2018-03-31' FROM ${attribution_v2}
)
