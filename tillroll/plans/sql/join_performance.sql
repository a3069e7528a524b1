-- Every valid line with its product key's metrics.
SELECT v."index", v.StockCode, CAST(year(v.InvoiceDate) AS INTEGER) AS Year, v.Country,
       CAST(p.TotalSales AS DOUBLE) AS TotalSales, p.TotalQuantity, p.AvgProfitMargin,
       p.SalesCategory_in_sales_final, p.ProfitCategory
FROM valid_sales v LEFT JOIN product_performance p
  ON v.StockCode = p.StockCode AND year(v.InvoiceDate) = p.Year AND v.Country = p.Country
