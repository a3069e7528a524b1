-- Valid lines, distinct invoices and sales per hour of invoice time.
SELECT date_trunc('hour', InvoiceDate) AS window_start, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales
FROM valid_sales WHERE InvoiceDate IS NOT NULL GROUP BY ALL
