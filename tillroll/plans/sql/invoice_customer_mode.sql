-- Most frequent known customer per invoice, ties to the smallest id.
SELECT InvoiceNo, CustomerID, n AS lines FROM (
  SELECT InvoiceNo, CustomerID, n,
         row_number() OVER (PARTITION BY InvoiceNo ORDER BY n DESC, CustomerID ASC) AS rn
  FROM (SELECT InvoiceNo, CustomerID, count(*) AS n FROM valid_sales
        WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL GROUP BY InvoiceNo, CustomerID))
WHERE rn = 1
