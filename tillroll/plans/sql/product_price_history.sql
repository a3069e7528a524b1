-- Every price each product sold at, with first and last sighting.
SELECT StockCode, CAST(UnitPrice AS DOUBLE) AS UnitPrice, first_seen, last_seen, lines, quantity,
       CAST(row_number() OVER (PARTITION BY StockCode ORDER BY first_seen, UnitPrice) AS INTEGER) AS price_order
FROM (SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen,
             count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity
      FROM valid_sales WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY StockCode, UnitPrice)
