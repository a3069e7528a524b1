-- The customer fill.
SELECT * FROM customer_fill
