-- Calendar parts of every typed line.
SELECT "index", InvoiceDate, CAST(year(InvoiceDate) AS INTEGER) AS Year,
  CAST(month(InvoiceDate) AS INTEGER) AS Month, monthname(InvoiceDate) AS MonthName,
  CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS DayOfWeek, dayname(InvoiceDate) AS NameOfDay
FROM typed_lines
