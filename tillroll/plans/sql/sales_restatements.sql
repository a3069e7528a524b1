-- Each month's sales by the month in which its lines landed, added up over landing months.
SELECT month, landed_month, lines, CAST(added AS DOUBLE) AS added_sales,
  CAST(sum(added) OVER landed AS DOUBLE) AS sales_to_date,
  CAST(sum(added) OVER landed AS DOUBLE) / CAST(sum(added) OVER (PARTITION BY month) AS DOUBLE) AS complete_share
FROM (SELECT CAST(date_trunc('month', v.InvoiceDate) AS DATE) AS month,
        CAST(date_trunc('month', d.modified_at) AS DATE) AS landed_month,
        count(*) AS lines, sum(v.Quantity * v.UnitPrice) AS added
      FROM valid_sales v JOIN landing_discover d ON v.source_file = d.file_path
      WHERE v.InvoiceDate IS NOT NULL GROUP BY ALL)
WINDOW landed AS (PARTITION BY month ORDER BY landed_month)
