WITH wanted AS (
    SELECT customer_id, engine, name AS account,
        unnest(['yesterday', 'last_7_days', 'last_14_days', 'last_six_months']) AS period,
        unnest(['2018-03-30', '2018-03-24', '2018-03-17', '2017-09-01'])::DATE AS first_day,
        unnest(['2018-03-30', '2018-03-30', '2018-03-30', '2018-02-28'])::DATE AS last_day
    FROM ad_accounts
    WHERE NOT contains(lower(name), 'mcc')
)
SELECT customer_id, period, w.engine, w.account,
    ifnull(sum(COLUMNS(['impressions', 'clicks'])), 0)::BIGINT, ifnull(sum(COLUMNS(['conversions', 'cost_gbp'])), 0)
FROM wanted w
LEFT JOIN ${load_adgroup_facts} f ON f.engine = w.engine AND f.account = w.account AND f.day BETWEEN first_day AND last_day
GROUP BY ALL
