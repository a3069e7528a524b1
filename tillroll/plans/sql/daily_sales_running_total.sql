-- Daily sales and the running total within each year.
SELECT day, CAST(sales AS DOUBLE) AS sales,
       CAST(sum(sales) OVER (PARTITION BY year(day) ORDER BY day) AS DOUBLE) AS year_to_date
FROM (SELECT CAST(InvoiceDate AS DATE) AS day, sum(Quantity * UnitPrice) AS sales FROM enriched_exact
      WHERE InvoiceDate IS NOT NULL GROUP BY ALL)
