SELECT engine, campaign_id, count(*) AS n_users, sum(s.ltr_12m) AS standard_ltr, sum(r.ltr_12m) AS responsive_ltr,
    avg(abs(s.ltr_12m - r.ltr_12m)::DOUBLE) AS mean_abs_gap,
    if(count(*) > 2 AND count(DISTINCT s.ltr_12m) > 1 AND count(DISTINCT r.ltr_12m) > 1, corr(s.ltr_12m, r.ltr_12m), NULL) AS correlation
FROM (SELECT DISTINCT id_user, engine, campaign_id FROM ${tracked_visits})
JOIN user_ltv s USING (id_user)
JOIN user_ltv r USING (id_user)
WHERE s.model = 'standard' AND r.model = 'responsive' AND s.ltr_12m IS NOT NULL AND r.ltr_12m IS NOT NULL
GROUP BY ALL
