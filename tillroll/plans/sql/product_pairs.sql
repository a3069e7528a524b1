-- Product pairs on at least two invoices, baskets over 500 products skipped.
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM valid_sales
           WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
k AS (SELECT * FROM b WHERE InvoiceNo IN (SELECT InvoiceNo FROM b GROUP BY InvoiceNo HAVING count(*) <= 500))
SELECT x.StockCode AS product_a, y.StockCode AS product_b, count(*) AS invoices
FROM k x JOIN k y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode
GROUP BY ALL HAVING count(*) >= 2
