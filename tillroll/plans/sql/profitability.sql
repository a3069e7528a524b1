-- Sales, cost, profit and margin per product and country.
SELECT StockCode, Country, CAST(sales AS DOUBLE) AS sales, CAST(cost AS DOUBLE) AS cost,
       CAST(sales - cost AS DOUBLE) AS profit, CAST(sales - cost AS DOUBLE) / CAST(sales AS DOUBLE) AS margin
FROM (SELECT StockCode, Country, sum(Quantity * UnitPrice) AS sales,
             sum(Quantity * (UnitPrice * 0.8)) AS cost
      FROM enriched_exact WHERE StockCode IS NOT NULL AND Country IS NOT NULL
      GROUP BY StockCode, Country)
