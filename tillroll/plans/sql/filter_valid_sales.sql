-- Typed lines with positive quantity and unit price.
SELECT * REPLACE (CAST(UnitPrice AS DOUBLE) AS UnitPrice) FROM valid_sales
