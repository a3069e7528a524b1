-- Each country's sales, share of the year and rank within the year.
SELECT Year, Country, CAST(sales AS DOUBLE) AS sales,
       CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY Year) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY Year ORDER BY sales DESC, Country) AS INTEGER) AS rank
FROM (SELECT Year, Country, sum(Quantity * UnitPrice) AS sales FROM enriched_exact
      WHERE Year IS NOT NULL AND Country IS NOT NULL GROUP BY Year, Country)
