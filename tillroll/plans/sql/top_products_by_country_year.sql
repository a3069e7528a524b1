-- The ten best-selling products within each year and country.
SELECT Year, Country, rank, StockCode, CAST(sales AS DOUBLE) AS sales, quantity FROM (
  SELECT Year, Country, StockCode, sales, quantity,
         CAST(row_number() OVER (PARTITION BY Year, Country ORDER BY sales DESC, StockCode) AS INTEGER) AS rank
  FROM (SELECT Year, Country, StockCode, sum(Quantity * UnitPrice) AS sales,
               CAST(sum(Quantity) AS BIGINT) AS quantity
        FROM enriched_exact
        WHERE StockCode IS NOT NULL AND Year IS NOT NULL AND Country IS NOT NULL
        GROUP BY Year, Country, StockCode))
WHERE rank <= 10
