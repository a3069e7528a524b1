-- Active, new and returning customers per month.
WITH first AS (SELECT CustomerID, min(month) AS first_month FROM customer_months GROUP BY CustomerID)
SELECT c.month, count(*) AS customers, count(*) FILTER (WHERE c.month = f.first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE c.month = f.first_month) AS returning
FROM customer_months c JOIN first f USING (CustomerID) GROUP BY c.month
