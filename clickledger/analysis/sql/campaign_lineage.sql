WITH RECURSIVE namings AS (
    SELECT feed, campaign_id, account_name, campaign_name, min(loaded_at) AS seen
    FROM ad_elements WHERE campaign_id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT feed, a.campaign_id AS member, b.campaign_id AS linked
    FROM namings a JOIN namings b USING (feed, account_name, campaign_name)
), reachable AS (
    SELECT feed, campaign_id, campaign_id AS member FROM namings
    UNION
    SELECT feed, campaign_id, linked FROM reachable JOIN links USING (feed, member)
)
SELECT r.feed, r.campaign_id, min(member) AS lineage_id, count(DISTINCT member) AS n_campaigns, min(seen) AS first_seen
FROM reachable r JOIN namings n ON n.feed = r.feed AND n.campaign_id = r.member
GROUP BY ALL
