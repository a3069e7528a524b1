-- Invoices whose valid lines name two or more customers.
SELECT InvoiceNo, count(DISTINCT CustomerID) AS customers, list_sort(list(DISTINCT CustomerID) FILTER (WHERE CustomerID IS NOT NULL)) AS customer_list,
       count(*) AS lines, count(*) FILTER (WHERE CustomerID IS NULL) AS missing
FROM valid_sales WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo HAVING count(DISTINCT CustomerID) >= 2
