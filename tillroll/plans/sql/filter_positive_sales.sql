-- Typed lines whose value is above zero.
SELECT "index", Quantity, CAST(UnitPrice AS DOUBLE) AS UnitPrice, CAST(Quantity * UnitPrice AS DOUBLE) AS SalesValue
FROM typed_lines WHERE Quantity * UnitPrice > 0
