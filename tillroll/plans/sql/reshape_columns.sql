-- The invoice customer lookup, renamed for joining.
SELECT InvoiceNo, CustomerID AS MostCommonCustomerID FROM invoice_customer_mode
