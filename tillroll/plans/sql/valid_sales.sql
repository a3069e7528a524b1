-- Sale lines: positive quantity and unit price.
SELECT * FROM typed_lines WHERE Quantity > 0 AND UnitPrice > 0
