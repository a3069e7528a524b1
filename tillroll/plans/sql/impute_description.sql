-- The description fill.
SELECT * FROM description_fill
