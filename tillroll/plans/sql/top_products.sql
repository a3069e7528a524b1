-- The ten best-selling products overall.
WITH totals AS (
  SELECT StockCode, sum(Quantity * UnitPrice) AS sales, CAST(sum(Quantity) AS BIGINT) AS quantity
  FROM enriched_exact WHERE StockCode IS NOT NULL GROUP BY StockCode),
names AS (
  SELECT StockCode, Description FROM (
    SELECT StockCode, Description, row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC,
           Description ASC NULLS LAST) AS rn
    FROM enriched_exact WHERE StockCode IS NOT NULL GROUP BY StockCode, Description) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, StockCode) AS INTEGER) AS rank, t.StockCode,
       n.Description, CAST(sales AS DOUBLE) AS sales, quantity
FROM totals t LEFT JOIN names n USING (StockCode)
ORDER BY rank LIMIT 10
