-- Lines, distinct invoices and quantity per product.
SELECT StockCode, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, CAST(sum(Quantity) AS BIGINT) AS quantity
FROM valid_sales WHERE StockCode IS NOT NULL GROUP BY StockCode
