-- Raw lines with every reason they are set aside.
SELECT "index", source_file, reasons FROM (
  SELECT "index", source_file, list_filter([
      CASE WHEN Quantity IS NULL THEN 'missing_quantity' END,
      CASE WHEN Quantity IS NOT NULL AND q IS NULL THEN 'bad_quantity' END,
      CASE WHEN UnitPrice IS NULL THEN 'missing_price' END,
      CASE WHEN UnitPrice IS NOT NULL AND p IS NULL THEN 'bad_price' END,
      CASE WHEN InvoiceDate IS NULL THEN 'missing_date' END,
      CASE WHEN InvoiceDate IS NOT NULL AND t IS NULL THEN 'bad_date' END,
      CASE WHEN CustomerID IS NOT NULL AND c IS NULL THEN 'bad_customer' END,
      CASE WHEN q IS NOT NULL AND p IS NOT NULL AND (q <= 0 OR p <= 0) THEN 'not_sale' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *,
    CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(trim(UnitPrice) AS DECIMAL(20, 6)) END AS p,
    CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M') END AS t,
    CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+([.]0*)?')
         THEN TRY_CAST(regexp_extract(trim(CustomerID), '^[+-]?[0-9]+') AS BIGINT) END AS c
  FROM invoice_lines))
WHERE len(reasons) > 0
