-- Raw rows occurring more than once over the nine CSV columns.
SELECT "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS occurrences
FROM invoice_lines
GROUP BY "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) > 1
