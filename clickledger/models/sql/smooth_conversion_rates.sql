WITH sums AS (
    SELECT engine, campaign_id, adgroup_id, sum(clicks)::BIGINT AS clicks, ifnull(sum(conversions), 0) AS conversions
    FROM ${load_adgroup_facts}
    WHERE campaign_id IS NOT NULL AND adgroup_id IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, conversions::DOUBLE / clicks AS raw_rate, (sum(conversions) OVER peers)::DOUBLE / sum(clicks) OVER peers AS prior_rate
    FROM sums
    WHERE clicks > 0
    WINDOW peers AS (PARTITION BY engine)
), priors AS (
    SELECT engine, sum(clicks * pow(raw_rate - prior_rate, 2) - prior_rate) / sum(clicks) AS spread FROM rates GROUP BY engine
)
SELECT rates.*, if(prior_rate > 0 AND spread > 0, prior_rate / spread, NULL) AS prior_clicks,
    ifnull((conversions + prior_clicks * prior_rate) / (clicks + prior_clicks), prior_rate) AS smoothed_rate
FROM rates JOIN priors USING (engine)
