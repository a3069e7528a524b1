-- Sales and quantity per product, year and country, null keys included.
SELECT StockCode, CAST(year(InvoiceDate) AS INTEGER) AS Year, Country,
       sum(Quantity * UnitPrice) AS TotalSales, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity
FROM valid_sales GROUP BY StockCode, Year, Country
