-- The description on the most valid lines.
SELECT description_mode AS Description, CASE WHEN description_mode IS NOT NULL THEN description_lines END AS lines
FROM global_modes
