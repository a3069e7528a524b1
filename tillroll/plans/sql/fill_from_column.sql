-- Missing customers taken from the invoice mode only.
SELECT v."index", v.InvoiceNo, coalesce(v.CustomerID, m.CustomerID) AS CustomerID
FROM valid_sales v LEFT JOIN invoice_customer_mode m ON v.InvoiceNo = m.InvoiceNo
