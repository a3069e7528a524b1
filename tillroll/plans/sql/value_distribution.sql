-- Exact quartiles and share below ten of quantity and unit price.
SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max, avg(CASE WHEN v < 10 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_below
FROM (SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS v FROM valid_sales
      UNION ALL SELECT 'UnitPrice', CAST(UnitPrice AS DOUBLE) FROM valid_sales)
GROUP BY column_name
