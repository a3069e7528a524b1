-- Metrics and both tiers per full product key.
SELECT s.StockCode, s.Year, s.Country, s.TotalSales, v.TotalQuantity, p.AvgProfitMargin,
       s.SalesCategory AS SalesCategory_in_sales_final, p.ProfitCategory
FROM sales_tier s
JOIN profit_tier p USING (StockCode, Year, Country)
JOIN sales_volume v USING (StockCode, Year, Country)
