-- Own customers seen in two or more countries.
SELECT CustomerID, count(DISTINCT Country) AS countries, list_sort(list(DISTINCT Country)) AS country_list
FROM typed_lines WHERE CustomerID IS NOT NULL AND Country IS NOT NULL
GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2
