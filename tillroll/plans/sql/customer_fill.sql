-- Each valid line's filled customer and its source.
SELECT "index", InvoiceNo, CustomerID, CustomerSource AS source FROM customer_fill_lines
