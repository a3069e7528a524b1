-- Margin of each valid line.
SELECT "index", CAST((UnitPrice - UnitPrice * 0.8) / UnitPrice AS DOUBLE) AS ProfitMargin FROM valid_sales
