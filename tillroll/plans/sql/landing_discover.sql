-- Candidate CSV files, one per base name, the smallest path winning.
SELECT file_path, file_name, size_bytes, modified_at FROM landing_files
WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_path) = 1
