-- Valid lines with their product's most frequent description.
SELECT v."index", v.StockCode, v.Description, m.Description AS MostCommonDescription
FROM valid_sales v LEFT JOIN product_description_mode m ON v.StockCode = m.StockCode
