-- Active customers of each first-purchase cohort in later months.
WITH first AS (SELECT CustomerID, min(month) AS cohort_month FROM customer_months GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, c.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM customer_months c JOIN first f USING (CustomerID) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size
