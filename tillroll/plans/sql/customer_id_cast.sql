-- Raw customer cells with their ids.
SELECT "index", CustomerID AS CustomerIDText,
  CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+([.]0*)?')
       THEN TRY_CAST(regexp_extract(trim(CustomerID), '^[+-]?[0-9]+') AS BIGINT) END AS CustomerID
FROM invoice_lines
