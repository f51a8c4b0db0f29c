WITH scores AS (
    SELECT DISTINCT ON (campaign_id, adgroup_id, keyword, day) campaign_id, adgroup_id, keyword, day, quality_score AS score
    FROM ${google_lines}
    WHERE report = 'google_keyword' AND COLUMNS(['campaign_id', 'adgroup_id', 'keyword', 'quality_score']) IS NOT NULL
    ORDER BY exported_at DESC, quality_score DESC
)
SELECT *, lag(day) OVER days AS previous_day, lag(score) OVER days AS previous_score
FROM scores
WINDOW days AS (PARTITION BY campaign_id, adgroup_id, keyword ORDER BY day)
QUALIFY score <> previous_score
