-- Sales tier bucket and label per product key.
SELECT StockCode, Year, Country, bucket, SalesCategory AS label FROM sales_tier
