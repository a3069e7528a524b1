-- Most frequent description per product; null is a candidate that loses ties.
SELECT StockCode, Description, n AS lines FROM (
  SELECT StockCode, Description, n,
         row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, Description ASC NULLS LAST) AS rn
  FROM (SELECT StockCode, Description, count(*) AS n FROM valid_sales
        WHERE StockCode IS NOT NULL GROUP BY StockCode, Description))
WHERE rn = 1
