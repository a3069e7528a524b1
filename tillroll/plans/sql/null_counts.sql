-- Nulls per raw column.
SELECT column_name, null_count FROM raw_profile
