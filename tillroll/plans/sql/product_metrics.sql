-- One row per full product key with its usual description and metrics.
SELECT StockCode, Year, Country, Description, CAST(Product_Performance_TotalSales AS DOUBLE) AS TotalSales,
       TotalQuantity, CAST(AvgProfitMargin AS DOUBLE) AS AvgProfitMargin, SalesCategory_in_sales_final, ProfitCategory
FROM (SELECT *, row_number() OVER (PARTITION BY StockCode, Year, Country
                                   ORDER BY n DESC, Description ASC NULLS LAST) AS rn
      FROM (SELECT StockCode, Year, Country, Description, count(*) AS n,
                   max(Product_Performance_TotalSales) AS Product_Performance_TotalSales,
                   max(TotalQuantity) AS TotalQuantity, max(AvgProfitMargin) AS AvgProfitMargin,
                   max(SalesCategory_in_sales_final) AS SalesCategory_in_sales_final,
                   max(ProfitCategory) AS ProfitCategory
            FROM enriched_exact
            WHERE StockCode IS NOT NULL AND Year IS NOT NULL AND Country IS NOT NULL
            GROUP BY StockCode, Year, Country, Description))
WHERE rn = 1
