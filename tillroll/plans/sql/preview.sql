-- The first twenty typed lines.
SELECT CAST(row_number() OVER (ORDER BY "index" NULLS LAST, source_file NULLS LAST, InvoiceNo NULLS LAST,
         StockCode NULLS LAST, Description NULLS LAST, Quantity NULLS LAST, InvoiceDate NULLS LAST,
         UnitPrice NULLS LAST, CustomerID NULLS LAST, Country NULLS LAST) AS INTEGER) AS position,
       "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, CAST(UnitPrice AS DOUBLE) AS UnitPrice,
       CustomerID, Country, source_file
FROM typed_lines ORDER BY position LIMIT 20
