-- Filled valid lines with calendar columns and product metrics.
SELECT f."index", f.InvoiceNo, f.StockCode, f.Description, f.Quantity, f.InvoiceDate,
  f.UnitPrice, f.CustomerID, f.Country,
  CAST(year(f.InvoiceDate) AS INTEGER) AS Year, CAST(month(f.InvoiceDate) AS INTEGER) AS Month,
  monthname(f.InvoiceDate) AS MonthName, CAST(dayofweek(f.InvoiceDate) + 1 AS INTEGER) AS DayOfWeek,
  dayname(f.InvoiceDate) AS NameOfDay,
  p.TotalSales AS Product_Performance_TotalSales, p.TotalQuantity, p.AvgProfitMargin,
  p.SalesCategory_in_sales_final, p.ProfitCategory,
  f.CustomerSource, f.DescriptionSource, f.source_file
FROM filled_lines f
LEFT JOIN product_performance p
  ON f.StockCode = p.StockCode AND year(f.InvoiceDate) = p.Year AND f.Country = p.Country
