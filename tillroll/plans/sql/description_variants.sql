-- Products with several exact descriptions and the count after normalising.
SELECT StockCode, count(DISTINCT Description) AS variants,
       count(DISTINCT upper(regexp_replace(nfc_normalize(Description), '^\s+|\s+$', '', 'g'))) AS normalized_variants
FROM invoice_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL
GROUP BY StockCode HAVING count(DISTINCT Description) > 1
