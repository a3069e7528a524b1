-- Sales by year and country, by year, and overall.
SELECT CASE GROUPING(Year, Country) WHEN 0 THEN 'year_country' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       Year, Country, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales
FROM enriched_exact GROUP BY ROLLUP (Year, Country)
