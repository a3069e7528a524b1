-- Valid lines with their invoice's most frequent customer.
SELECT v."index", v.InvoiceNo, v.CustomerID, m.CustomerID AS MostCommonCustomerID
FROM valid_sales v LEFT JOIN invoice_customer_mode m ON v.InvoiceNo = m.InvoiceNo
