-- Valid lines priced more than three times away from the product median.
WITH med AS (SELECT StockCode, quantile_cont(CAST(UnitPrice AS DOUBLE), 0.5) AS median_price FROM valid_sales
             WHERE StockCode IS NOT NULL GROUP BY StockCode)
SELECT v."index", v.StockCode, CAST(v.UnitPrice AS DOUBLE) AS UnitPrice, m.median_price,
       CAST(v.UnitPrice AS DOUBLE) / m.median_price AS ratio
FROM valid_sales v JOIN med m USING (StockCode)
WHERE CAST(v.UnitPrice AS DOUBLE) > 3 * m.median_price OR CAST(v.UnitPrice AS DOUBLE) < m.median_price / 3
