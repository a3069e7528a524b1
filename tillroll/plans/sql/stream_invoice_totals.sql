-- Per invoice over all typed lines: lines, priced lines, net value, cancellation flag.
SELECT InvoiceNo, count(*) AS lines,
       count(*) FILTER (WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL) AS priced_lines,
       CAST(sum(Quantity * UnitPrice) FILTER (WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL) AS DOUBLE) AS net_value,
       starts_with(InvoiceNo, 'C') AS is_cancellation
FROM typed_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
