-- Unit cost at 80% of the unit price.
SELECT "index", CAST(UnitPrice AS DOUBLE) AS UnitPrice, CAST(UnitPrice * 0.8 AS DOUBLE) AS CostPrice FROM valid_sales
