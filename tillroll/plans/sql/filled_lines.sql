-- Valid lines with both fills applied.
SELECT c.* REPLACE (coalesce(c.Description, m.Description, g.description_mode) AS Description),
  CASE WHEN c.Description IS NOT NULL THEN 'own'
       WHEN m.Description IS NOT NULL THEN 'product'
       WHEN g.description_mode IS NOT NULL THEN 'global' END AS DescriptionSource
FROM customer_fill_lines c
LEFT JOIN product_description_mode m ON c.StockCode = m.StockCode
CROSS JOIN global_modes g
