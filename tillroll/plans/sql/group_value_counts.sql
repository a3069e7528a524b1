-- Valid lines per invoice and known customer.
SELECT InvoiceNo, CustomerID, count(*) AS count FROM valid_sales
WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL GROUP BY InvoiceNo, CustomerID
