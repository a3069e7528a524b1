-- Per customer activity over lines that kept their own or invoice customer.
SELECT CustomerID, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales,
       min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase
FROM customer_fill_lines WHERE CustomerSource IN ('own', 'invoice') GROUP BY CustomerID
