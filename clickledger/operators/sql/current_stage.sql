-- The staged ad-group rows that no later load restates.
SELECT * FROM ${converted_stage}
QUALIFY rank() OVER (PARTITION BY engine, account, day ORDER BY loaded_at DESC) = 1
