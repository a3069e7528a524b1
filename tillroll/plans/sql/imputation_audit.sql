-- Valid lines per column and fill source, and their share.
SELECT column_name, source, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT 'CustomerID' AS column_name, CustomerSource AS source FROM filled_lines
      UNION ALL SELECT 'Description', DescriptionSource FROM filled_lines)
GROUP BY column_name, source
