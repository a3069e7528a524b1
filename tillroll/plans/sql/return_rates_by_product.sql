-- Quantity sold, cancelled and the return rate per product.
SELECT StockCode, sold, returned, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate FROM (
  SELECT StockCode,
    CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0 AND UnitPrice > 0), 0) AS BIGINT) AS sold,
    CAST(coalesce(sum(-Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0), 0) AS BIGINT) AS returned
  FROM typed_lines WHERE StockCode IS NOT NULL GROUP BY StockCode)
WHERE sold > 0 OR returned > 0
