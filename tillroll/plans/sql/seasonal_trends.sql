-- Monthly sales per country and the change from the previous calendar month.
WITH m AS (SELECT Country, Year, Month, sum(Quantity * UnitPrice) AS sales FROM enriched_exact
           WHERE Country IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL GROUP BY Country, Year, Month)
SELECT a.Country, a.Year, a.Month, CAST(a.sales AS DOUBLE) AS sales, CAST(b.sales AS DOUBLE) AS prev_sales,
       CAST(a.sales - b.sales AS DOUBLE) AS change
FROM m a LEFT JOIN m b ON a.Country = b.Country AND b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1
