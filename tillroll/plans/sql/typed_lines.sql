-- Landed lines with typed cells; malformed cells become null.
SELECT "index", InvoiceNo, StockCode, Description,
  CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity,
  CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
       THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M') END AS InvoiceDate,
  CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?[0-9]+([.][0-9]+)?')
       THEN TRY_CAST(trim(UnitPrice) AS DECIMAL(20, 6)) END AS UnitPrice,
  CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+([.]0*)?')
       THEN TRY_CAST(regexp_extract(trim(CustomerID), '^[+-]?[0-9]+') AS BIGINT) END AS CustomerID,
  Country, source_file
FROM invoice_lines
