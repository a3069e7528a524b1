-- Lines, quantity, sales and distinct products per country.
SELECT Country, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales, count(DISTINCT StockCode) AS products
FROM enriched_exact WHERE Country IS NOT NULL GROUP BY Country
