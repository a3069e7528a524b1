-- Mean quantity of the same calendar month over the span, for the three months after it.
WITH lines AS (SELECT StockCode, date_trunc('month', InvoiceDate)::DATE AS m, Quantity FROM enriched_exact
               WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(g AS DATE) AS m FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) t(g)),
products AS (SELECT DISTINCT StockCode FROM lines),
grid AS (SELECT p.StockCode, mo.m, coalesce((SELECT sum(Quantity) FROM lines l
           WHERE l.StockCode = p.StockCode AND l.m = mo.m), 0) AS qty FROM products p, months mo),
targets AS (SELECT h AS horizon, CAST(span.hi + to_months(h) AS DATE) AS forecast_month
            FROM span, range(1, 4) r(h))
SELECT p.StockCode, CAST(t.horizon AS INTEGER) AS horizon, t.forecast_month,
       (SELECT avg(qty) FROM grid g WHERE g.StockCode = p.StockCode
          AND month(g.m) = month(t.forecast_month))::DOUBLE AS forecast_quantity
FROM products p, targets t
