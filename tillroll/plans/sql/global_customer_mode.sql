-- The customer on the most valid lines.
SELECT customer_mode AS CustomerID, CASE WHEN customer_mode IS NOT NULL THEN customer_lines END AS lines FROM global_modes
