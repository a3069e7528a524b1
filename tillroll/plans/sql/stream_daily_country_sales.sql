-- Valid lines and sales per day and country.
SELECT CAST(InvoiceDate AS DATE) AS day, Country, count(*) AS lines, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales
FROM valid_sales WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL GROUP BY ALL
