WITH weeks AS (
    SELECT engine, campaign_id, date_trunc('week', day)::DATE AS week,
        sum(impressions)::DOUBLE AS shown, sum(clicks) / shown AS ctr, sum(cost_gbp) AS cost, cost / sum(clicks) AS cpc,
        shown > 0 AND sum(clicks) > 0 AND cost > 0 AS active
    FROM ${load_adgroup_facts}
    WHERE day < DATE '2018-03-26'
    GROUP BY engine, campaign_id, week
), compared AS (
    SELECT coalesce(now.engine, was.engine) AS engine, coalesce(now.campaign_id, was.campaign_id) AS campaign_id,
        coalesce(now.week, was.week + 7) AS week, ifnull(now.cost, 0) AS cost_gbp, cost_gbp - ifnull(was.cost, 0) AS change_gbp,
        now.active AND was.active AS steady,
        if(steady AND change_gbp != 0, change_gbp / ln(now.cost::DOUBLE / was.cost), now.cost::DOUBLE) AS weight,
        if(steady, weight * ln(now.shown / was.shown), 0) AS from_impressions,
        if(steady, weight * ln(now.ctr / was.ctr), 0) AS from_click_rate,
        if(steady, weight * ln(now.cpc / was.cpc), 0) AS from_click_price,
        if(steady, 0, change_gbp::DOUBLE) AS from_start_or_stop
    FROM weeks now
    FULL JOIN weeks was ON was.engine = now.engine AND was.campaign_id IS NOT DISTINCT FROM now.campaign_id AND was.week + 7 = now.week
)
SELECT * EXCLUDE (steady, weight) FROM compared
WHERE week > (SELECT min(week) FROM weeks) AND week < DATE '2018-03-26'
