-- Product performance with the sales tier attached again.
SELECT p.StockCode, p.Year, p.Country, CAST(p.TotalSales AS DOUBLE) AS TotalSales, p.TotalQuantity, p.AvgProfitMargin,
       p.SalesCategory_in_sales_final, p.ProfitCategory, t.SalesCategory AS SalesCategory_in_sales
FROM product_performance p LEFT JOIN sales_tier t USING (StockCode, Year, Country)
