-- Lines of every candidate file: what staging holds after a refresh.
SELECT * FROM invoice_lines WHERE source_file IN (SELECT file_path FROM landing_discover)
