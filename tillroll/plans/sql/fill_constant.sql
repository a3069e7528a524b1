-- Missing customers set to the overall mode.
SELECT "index", coalesce(CustomerID, (SELECT customer_mode FROM global_modes)) AS CustomerID FROM valid_sales
