-- Valid lines per known customer.
SELECT CustomerID, count(*) AS count FROM valid_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
