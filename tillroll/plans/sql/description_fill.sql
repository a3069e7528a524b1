-- Each valid line's filled description and its source.
SELECT v."index", v.StockCode, coalesce(v.Description, m.Description, g.description_mode) AS Description,
  CASE WHEN v.Description IS NOT NULL THEN 'own'
       WHEN m.Description IS NOT NULL THEN 'product'
       WHEN g.description_mode IS NOT NULL THEN 'global' END AS source
FROM valid_sales v
LEFT JOIN product_description_mode m ON v.StockCode = m.StockCode
CROSS JOIN global_modes g
