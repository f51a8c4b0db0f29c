WITH figures AS (
    SELECT country, region_id, engine, day, 0 AS users,
        if(s.currency = 'USD', round(cost::DECIMAL(24, 6) * rate, 6), cost) AS cost
    FROM region_spend s LEFT JOIN fx_rates ON from_currency_id = 3
    UNION ALL SELECT country, region_id, NULL, day, new_users, 0 FROM region_users
), active AS (
    SELECT DISTINCT country, region_id, engine, day FROM region_spend
    WHERE cost > 0 AND day < DATE '2018-03-31' AND country IS NOT NULL AND region_id IS NOT NULL
), starts AS (
    SELECT country, region_id, engine, min(day) AS first_day FROM active GROUP BY ALL
), gaps AS (
    SELECT country, region_id, engine, day + 1 AS pause_start,
        lead(day, 1, DATE '2018-03-31') OVER (PARTITION BY country, region_id, engine ORDER BY day) - 1 AS pause_end
    FROM active
    QUALIFY pause_end - pause_start >= 13
), members AS (
    SELECT g.*, s.region_id AS member, s.region_id = g.region_id AS is_own
    FROM gaps g JOIN starts s USING (country, engine)
    WHERE first_day <= pause_start - 28 AND (s.region_id = g.region_id OR NOT EXISTS (
        FROM gaps o
        WHERE o.country = g.country AND o.engine = g.engine AND o.region_id = s.region_id
            AND o.pause_start <= g.pause_end AND o.pause_end >= g.pause_start - 28
    ))
), sums AS (
    SELECT m.country, m.region_id, m.engine, pause_start, pause_end, member, is_own,
        ifnull(sum(users) FILTER (day < pause_start), 0) AS base_users, ifnull(sum(users) FILTER (day >= pause_start), 0) AS pause_users,
        ifnull(sum(cost) FILTER (day < pause_start), 0) AS base_cost, ifnull(sum(cost) FILTER (day >= pause_start), 0) AS pause_cost
    FROM members m
    LEFT JOIN figures f ON f.country = m.country AND f.region_id = member AND ifnull(f.engine, m.engine) = m.engine
        AND day BETWEEN pause_start - 28 AND pause_end
    GROUP BY ALL
), effects AS (
    SELECT country, region_id, engine, pause_start, pause_end, count(*) - 1 AS n_controls,
        (sum(pause_users) FILTER (is_own))::BIGINT AS actual_users,
        (sum(base_users) FILTER (is_own))::DOUBLE * sum(pause_users) FILTER (NOT is_own)
            / nullif(sum(base_users) FILTER (NOT is_own), 0) AS expected_users,
        (sum(base_cost) FILTER (is_own))::DOUBLE * sum(pause_cost) FILTER (NOT is_own)
            / nullif(sum(base_cost) FILTER (NOT is_own), 0) AS expected_cost
    FROM sums
    GROUP BY ALL
    HAVING bool_or(is_own)
)
SELECT * EXCLUDE (expected_cost), expected_users - actual_users AS lost_users, expected_cost FROM effects
