-- Valid lines with CustomerID filled and where it came from.
SELECT v.* REPLACE (coalesce(v.CustomerID, m.CustomerID, g.customer_mode) AS CustomerID),
  CASE WHEN v.CustomerID IS NOT NULL THEN 'own'
       WHEN m.CustomerID IS NOT NULL THEN 'invoice'
       WHEN g.customer_mode IS NOT NULL THEN 'global' END AS CustomerSource
FROM valid_sales v
LEFT JOIN invoice_customer_mode m ON v.InvoiceNo = m.InvoiceNo
CROSS JOIN global_modes g
