SELECT account, term, count(*) OVER rivals AS n_adgroups, (sum(shown) OVER rivals)::BIGINT AS impressions,
    campaign_id AS leader_campaign_id, adgroup_id AS leader_adgroup_id, shown / sum(shown) OVER rivals AS leader_share
FROM ${term_impressions}
WINDOW rivals AS (PARTITION BY account, term)
QUALIFY n_adgroups > 1 AND row_number() OVER (rivals ORDER BY shown DESC, campaign_id, adgroup_id) = 1
