-- Equal-count sales thirds per year and country; the best third is Low.
SELECT StockCode, Year, Country, TotalSales, bucket,
       CASE bucket WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS SalesCategory
FROM (SELECT *, CAST(ntile(3) OVER (PARTITION BY Year, Country
                ORDER BY TotalSales DESC, StockCode ASC NULLS LAST) AS INTEGER) AS bucket
      FROM sales_volume WHERE Year IS NOT NULL AND Country IS NOT NULL)
