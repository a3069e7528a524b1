-- Most frequent customer and description over all valid lines.
SELECT
  (SELECT CustomerID FROM valid_sales WHERE CustomerID IS NOT NULL
   GROUP BY CustomerID ORDER BY count(*) DESC, CustomerID LIMIT 1) AS customer_mode,
  coalesce((SELECT count(*) FROM valid_sales WHERE CustomerID IS NOT NULL
   GROUP BY CustomerID ORDER BY count(*) DESC, CustomerID LIMIT 1), 0) AS customer_lines,
  (SELECT Description FROM valid_sales WHERE Description IS NOT NULL
   GROUP BY Description ORDER BY count(*) DESC, Description LIMIT 1) AS description_mode,
  coalesce((SELECT count(*) FROM valid_sales WHERE Description IS NOT NULL
   GROUP BY Description ORDER BY count(*) DESC, Description LIMIT 1), 0) AS description_lines
