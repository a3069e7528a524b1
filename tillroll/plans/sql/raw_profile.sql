-- Null counts per raw column plus whole-row duplicate figures.
WITH groups AS (
  SELECT count(*) AS n FROM invoice_lines
  GROUP BY "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country),
stats AS (SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
                 CAST(sum(n) - count(*) AS BIGINT) AS extra_copies FROM groups),
nulls AS (UNPIVOT (SELECT count(*) FILTER (WHERE "index" IS NULL) AS "index",
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo, count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
    count(*) FILTER (WHERE Description IS NULL) AS Description, count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate, count(*) FILTER (WHERE UnitPrice IS NULL) AS UnitPrice,
    count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID, count(*) FILTER (WHERE Country IS NULL) AS Country,
    count(*) FILTER (WHERE source_file IS NULL) AS source_file FROM invoice_lines)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, total_rows, duplicate_groups, extra_copies
FROM nulls, stats
