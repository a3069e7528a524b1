-- Equal-count margin thirds per year and country over full product keys.
SELECT StockCode, Year, Country, AvgProfitMargin, bucket,
       CASE bucket WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS ProfitCategory
FROM (SELECT *, CAST(ntile(3) OVER (PARTITION BY Year, Country
                ORDER BY AvgProfitMargin DESC, StockCode ASC) AS INTEGER) AS bucket
      FROM profit_summary
      WHERE StockCode IS NOT NULL AND Year IS NOT NULL AND Country IS NOT NULL)
