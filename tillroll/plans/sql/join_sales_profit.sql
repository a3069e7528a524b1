-- Sales volume and profit summary merged on full product keys.
SELECT StockCode, Year, Country, CAST(s.TotalSales AS DOUBLE) AS TotalSales, s.TotalQuantity,
       p.AvgProfitMargin, CAST(p.Profit_TotalSales AS DOUBLE) AS Profit_TotalSales
FROM sales_volume s JOIN profit_summary p USING (StockCode, Year, Country)
