-- Landed lines of candidate files not yet loaded successfully.
SELECT "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file
FROM invoice_lines WHERE source_file IN (SELECT file_path FROM ingest_restart WHERE action = 'load')
