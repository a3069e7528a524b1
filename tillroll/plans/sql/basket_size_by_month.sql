-- Invoices, mean lines, mean and median value per month.
SELECT CAST(date_trunc('month', invoice_time) AS DATE) AS month, count(*) AS invoices,
       avg(lines)::DOUBLE AS mean_lines, avg(value)::DOUBLE AS mean_value, quantile_cont(value, 0.5)::DOUBLE AS median_value
FROM invoice_summary WHERE invoice_time IS NOT NULL GROUP BY ALL
