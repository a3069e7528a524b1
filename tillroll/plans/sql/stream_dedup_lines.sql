-- Each distinct nine-column raw line once.
SELECT DISTINCT "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
