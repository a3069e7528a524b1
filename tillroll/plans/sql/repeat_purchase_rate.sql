-- Share of each product's buyers who bought it on two or more invoices.
SELECT StockCode, count(*) AS buyers, count(*) FILTER (WHERE inv >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE inv >= 2) / count(*) AS rate
FROM (SELECT StockCode, CustomerID, count(DISTINCT InvoiceNo) AS inv FROM customer_fill_lines
      WHERE CustomerSource IN ('own', 'invoice') AND StockCode IS NOT NULL AND InvoiceNo IS NOT NULL
      GROUP BY StockCode, CustomerID)
GROUP BY StockCode
