-- Mean line margin (cost at 80% of price) and revenue per product key.
SELECT StockCode, CAST(year(InvoiceDate) AS INTEGER) AS Year, Country,
       round(avg((UnitPrice - UnitPrice * 0.8) / UnitPrice), 6) AS AvgProfitMargin,
       sum(Quantity * UnitPrice) AS Profit_TotalSales
FROM valid_sales GROUP BY StockCode, Year, Country
