-- The 19 published columns.
SELECT "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
  CAST(UnitPrice AS DOUBLE) AS UnitPrice, CustomerID, Country, Year, Month, MonthName,
  DayOfWeek, NameOfDay, CAST(Product_Performance_TotalSales AS DOUBLE) AS Product_Performance_TotalSales,
  TotalQuantity, CAST(AvgProfitMargin AS DOUBLE) AS AvgProfitMargin,
  SalesCategory_in_sales_final, ProfitCategory
FROM enriched_exact
