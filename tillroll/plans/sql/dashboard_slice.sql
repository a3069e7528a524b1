-- Totals of the lines each saved filter keeps.
SELECT f.filter_id, f.filter_name, count(e."index") AS lines,
       CAST(coalesce(sum(e.Quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(e.Quantity * e.UnitPrice), 0) AS DOUBLE) AS sales,
       count(DISTINCT e.CustomerID) AS customers
FROM dashboard_filters f
LEFT JOIN enriched_exact e
  ON (f.years IS NULL OR coalesce(list_contains(f.years, e.Year), false))
 AND (f.countries IS NULL OR coalesce(list_contains(f.countries, e.Country), false))
 AND (f.categories IS NULL OR coalesce(list_contains(f.categories, e.SalesCategory_in_sales_final), false))
GROUP BY f.filter_id, f.filter_name
