-- Products on more than one percent of valid lines with a product, counted exactly.
WITH c AS (SELECT StockCode, count(*) AS n FROM valid_sales WHERE StockCode IS NOT NULL GROUP BY StockCode)
SELECT StockCode, CAST(n AS DOUBLE) AS est_lines FROM c WHERE n > 0.01 * (SELECT sum(n) FROM c)
