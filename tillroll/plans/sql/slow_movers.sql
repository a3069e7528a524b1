-- Products without a sale in the last ninety days of the data.
WITH l AS (SELECT * FROM enriched_exact WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL),
last_day AS (SELECT CAST(max(InvoiceDate) AS DATE) AS d FROM l)
SELECT StockCode, max(InvoiceDate) AS last_sale,
       CAST(datediff('day', CAST(max(InvoiceDate) AS DATE), (SELECT d FROM last_day)) AS INTEGER) AS days_since,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS lifetime_sales
FROM l GROUP BY StockCode
HAVING datediff('day', CAST(max(InvoiceDate) AS DATE), (SELECT d FROM last_day)) > 90
