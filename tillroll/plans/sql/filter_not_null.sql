-- Valid lines with their own customer.
SELECT * REPLACE (CAST(UnitPrice AS DOUBLE) AS UnitPrice) FROM valid_sales WHERE CustomerID IS NOT NULL
