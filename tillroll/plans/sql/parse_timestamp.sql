-- Raw invoice times with their parsed values.
SELECT "index", InvoiceDate AS InvoiceDateText,
  CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
       THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M') END AS InvoiceDate
FROM invoice_lines
