-- Number of landed lines.
SELECT count(*) AS rows FROM invoice_lines
