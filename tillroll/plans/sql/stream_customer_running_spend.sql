-- Lines, sales and last purchase per own customer.
SELECT CustomerID, count(*) AS lines, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales, max(InvoiceDate) AS last_seen
FROM valid_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
