-- Latest logged status and the restart action of each candidate file.
SELECT d.file_name, d.file_path,
  (SELECT l.status FROM ingest_log l WHERE l.file_name = d.file_name
   ORDER BY l.logged_at DESC, l.entry_id DESC LIMIT 1) AS last_status,
  CASE WHEN EXISTS (SELECT 1 FROM ingest_log l WHERE l.file_name = d.file_name AND l.status = 'ok')
       THEN 'skip' ELSE 'load' END AS action
FROM landing_discover d
