-- Purchase days, mean and longest gap per customer.
WITH d AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS d FROM customer_fill_lines
           WHERE CustomerSource IN ('own', 'invoice') AND InvoiceDate IS NOT NULL),
g AS (SELECT CustomerID, d, datediff('day', lag(d) OVER (PARTITION BY CustomerID ORDER BY d), d) AS gap FROM d)
SELECT CustomerID, count(*) AS purchase_days, datediff('day', min(d), max(d)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY CustomerID HAVING count(*) >= 2
