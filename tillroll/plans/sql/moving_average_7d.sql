-- Daily sales per country with the trailing seven-day average.
WITH d AS (SELECT Country, CAST(InvoiceDate AS DATE) AS day, sum(Quantity * UnitPrice) AS sales FROM enriched_exact
           WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL GROUP BY ALL)
SELECT a.Country, a.day, CAST(a.sales AS DOUBLE) AS sales,
       (SELECT CAST(sum(b.sales) AS DOUBLE) FROM d b WHERE b.Country = a.Country
          AND b.day BETWEEN a.day - 6 AND a.day) / 7 AS avg_7d
FROM d a
