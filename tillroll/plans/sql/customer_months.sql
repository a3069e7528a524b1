-- Distinct (customer, month) of lines with their own or invoice customer.
SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
FROM customer_fill_lines WHERE CustomerSource IN ('own', 'invoice') AND InvoiceDate IS NOT NULL
