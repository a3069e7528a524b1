-- Customers in equal-count spending bands (1 = biggest) within each country.
SELECT Country, CustomerID, CAST(sales AS DOUBLE) AS sales,
       CAST(ntile(4) OVER (PARTITION BY Country ORDER BY sales DESC, CustomerID) AS INTEGER) AS band
FROM (SELECT Country, CustomerID, sum(Quantity * UnitPrice) AS sales FROM customer_fill_lines
      WHERE CustomerSource IN ('own', 'invoice') AND Country IS NOT NULL GROUP BY Country, CustomerID)
