-- The published lines in the legacy warehouse types.
SELECT "index", InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
  CAST(UnitPrice AS FLOAT) AS UnitPrice, CustomerID, Country, Year, Month, MonthName,
  DayOfWeek, NameOfDay, CAST(Product_Performance_TotalSales AS FLOAT) AS Product_Performance_TotalSales,
  TotalQuantity, CAST(AvgProfitMargin AS FLOAT) AS AvgProfitMargin,
  SalesCategory_in_sales_final, ProfitCategory
FROM enriched_exact
