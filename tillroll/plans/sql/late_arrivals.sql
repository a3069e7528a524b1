-- Per landed file, lines of invoices two or more months older than the file.
SELECT t.source_file AS file_path, count(*) AS lines, count(t.InvoiceDate) AS dated_lines,
       count(*) FILTER (WHERE t.InvoiceDate IS NOT NULL AND (year(f.modified_at) * 12 + month(f.modified_at))
                        - (year(t.InvoiceDate) * 12 + month(t.InvoiceDate)) >= 2) AS late_lines,
       min(t.InvoiceDate) AS earliest_invoice
FROM typed_lines t JOIN landing_files f ON t.source_file = f.file_path GROUP BY t.source_file
