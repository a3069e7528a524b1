-- Year-over-year sales growth per product.
WITH y AS (SELECT StockCode, Year, sum(Quantity * UnitPrice) AS sales FROM enriched_exact
           WHERE StockCode IS NOT NULL AND Year IS NOT NULL GROUP BY StockCode, Year)
SELECT a.StockCode, a.Year, CAST(a.sales AS DOUBLE) AS sales, CAST(b.sales AS DOUBLE) AS prev_sales,
       CAST(a.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) - 1 AS growth
FROM y a LEFT JOIN y b ON a.StockCode = b.StockCode AND b.Year = a.Year - 1
