-- Value of each valid line.
SELECT "index", CAST(Quantity * UnitPrice AS DOUBLE) AS SalesValue FROM valid_sales
