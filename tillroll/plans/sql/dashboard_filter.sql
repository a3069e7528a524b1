-- Lines each saved filter keeps.
SELECT f.filter_id, e."index"
FROM dashboard_filters f JOIN enriched_exact e
  ON (f.years IS NULL OR coalesce(list_contains(f.years, e.Year), false))
 AND (f.countries IS NULL OR coalesce(list_contains(f.countries, e.Country), false))
 AND (f.categories IS NULL OR coalesce(list_contains(f.categories, e.SalesCategory_in_sales_final), false))
