-- Per invoice totals, usual customer and time.
WITH buyer AS (SELECT InvoiceNo, CustomerID FROM (
  SELECT InvoiceNo, CustomerID, row_number() OVER (PARTITION BY InvoiceNo ORDER BY count(*) DESC, CustomerID) AS rn
  FROM enriched_exact WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL GROUP BY InvoiceNo, CustomerID) WHERE rn = 1)
SELECT e.InvoiceNo, count(*) AS lines, count(DISTINCT StockCode) AS products, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS value, any_value(b.CustomerID) AS CustomerID,
       min(InvoiceDate) AS invoice_time
FROM enriched_exact e LEFT JOIN buyer b USING (InvoiceNo)
WHERE e.InvoiceNo IS NOT NULL GROUP BY e.InvoiceNo
