-- Equal-count recency, frequency and spend scores over all customers.
WITH a AS (SELECT CustomerID, invoices, sales, last_purchase FROM (
             SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, sum(Quantity * UnitPrice) AS sales,
                    max(InvoiceDate) AS last_purchase
             FROM customer_fill_lines WHERE CustomerSource IN ('own', 'invoice') GROUP BY CustomerID)
           WHERE last_purchase IS NOT NULL),
b AS (SELECT CustomerID, CAST(datediff('day', CAST(last_purchase AS DATE),
             (SELECT max(CAST(last_purchase AS DATE)) FROM a) + 1) AS INTEGER) AS recency_days,
             invoices AS frequency, CAST(sales AS DOUBLE) AS monetary FROM a)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, CustomerID) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, CustomerID) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, CustomerID) AS INTEGER) AS m_score
FROM b
