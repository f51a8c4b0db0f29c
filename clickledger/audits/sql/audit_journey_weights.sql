SELECT user_id, model, count(*) AS n_weights, sum(weight) AS total, count(*) FILTER (weight < 0 OR weight > 1) AS n_out_of_range
FROM touches UNPIVOT (weight FOR model IN (first_paid_touch, even_weights, first_team_touch))
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING n_out_of_range > 0 OR least(abs(total), abs(total - 1)) > 1e-6
