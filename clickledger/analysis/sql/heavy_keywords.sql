SELECT term, sum(shown)::BIGINT AS impressions, (sum(sum(shown)) OVER ())::BIGINT AS total_impressions
FROM ${term_impressions}
GROUP BY term
QUALIFY 200 * impressions >= total_impressions
