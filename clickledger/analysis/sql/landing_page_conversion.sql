WITH addresses AS (
    SELECT *, string_split_regex(url_first_visit, '[?#]')[1] AS address, address[strpos(address, '://') + 3:] AS from_host
    FROM ${tracked_visits}
), pages AS (
    SELECT *, rtrim(lower(if(contains(address, '://'), from_host[strpos(from_host || '/', '/'):], address)), '/') AS path
    FROM addresses
)
SELECT engine, if(path = '', '/', path) AS page, count(DISTINCT id_user) AS n_users,
    count(DISTINCT id_user) FILTER (first_successful_payment_transferred IS NOT NULL) AS n_payers, n_payers / n_users AS pay_rate
FROM pages
GROUP BY engine, page
