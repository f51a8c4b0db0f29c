SELECT * EXCLUDE (loaded_at) FROM quality_stage
QUALIFY rank() OVER (PARTITION BY engine, account, day ORDER BY loaded_at DESC) = 1
