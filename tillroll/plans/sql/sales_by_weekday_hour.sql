-- Lines and sales per weekday and hour.
SELECT CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS DayOfWeek, CAST(hour(InvoiceDate) AS INTEGER) AS hour,
       count(*) AS lines, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS sales
FROM enriched_exact WHERE InvoiceDate IS NOT NULL GROUP BY ALL
