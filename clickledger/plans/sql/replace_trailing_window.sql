SELECT * FROM quality_stage kept
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT loaded_at FROM quality_stage) later
    WHERE later.loaded_at > kept.loaded_at AND kept.day >= later.loaded_at::DATE - 7
)
