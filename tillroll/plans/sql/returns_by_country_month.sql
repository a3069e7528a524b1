-- Cancellation lines, quantity and value returned per country and month.
SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, count(*) AS lines,
       CAST(sum(-Quantity) AS BIGINT) AS returned_quantity,
       CAST(coalesce(sum(-Quantity * UnitPrice), 0) AS DOUBLE) AS returned_value
FROM typed_lines
WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND Country IS NOT NULL AND InvoiceDate IS NOT NULL
GROUP BY ALL
