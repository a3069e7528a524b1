-- Each cancellation line with the latest earlier sale of the same product to the same customer.
WITH c AS (SELECT * FROM typed_lines WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0
           AND CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL),
m AS (SELECT c."index" AS cancel_index, c.InvoiceNo AS cancel_invoice, c.StockCode, c.CustomerID,
             c.InvoiceDate AS ct, s.InvoiceNo AS matched_invoice, s."index" AS matched_index, s.InvoiceDate AS st,
             row_number() OVER (PARTITION BY c.rid ORDER BY s.InvoiceDate DESC NULLS LAST,
                                s.InvoiceNo DESC NULLS LAST, s."index" DESC NULLS LAST) AS rn
      FROM (SELECT *, row_number() OVER () AS rid FROM c) c
      LEFT JOIN valid_sales s ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode
                              AND s.InvoiceDate <= c.InvoiceDate)
SELECT cancel_index, cancel_invoice, StockCode, CustomerID, matched_invoice, matched_index,
       CAST(datediff('minute', st, ct) AS BIGINT) AS minutes_before
FROM m WHERE rn = 1
