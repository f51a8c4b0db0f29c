WITH daily AS ${campaign_days}, calendar AS (
    SELECT engine, campaign_id, unnest(generate_series(min(day), DATE '2018-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY engine, campaign_id
), series AS (
    SELECT engine, campaign_id, day, ifnull(cost_gbp, 0) AS cost_gbp FROM calendar LEFT JOIN daily USING (engine, campaign_id, day)
), judged AS (
    SELECT *, median(cost_gbp) OVER past AS median_cost, mad(cost_gbp) OVER past AS mad
    FROM series
    WINDOW past AS (PARTITION BY engine, campaign_id ORDER BY day ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 21
)
SELECT *, (cost_gbp - median_cost)::DOUBLE / mad AS score FROM judged WHERE mad > 0 AND abs(cost_gbp - median_cost) > 5 * mad
