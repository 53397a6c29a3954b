-- Customers by the month of their first purchase, and how many of them buy in each later month.
, purchases AS (
    SELECT custno, CAST(date_trunc('month', txndt) AS DATE) AS month, amount
    FROM conformed_sales WHERE custno IS NOT NULL AND txndt IS NOT NULL AND (amount IS NULL OR amount >= 0)),
firsts AS (SELECT custno, min(month) AS cohort_month FROM purchases GROUP BY custno),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, customers, CAST(unnest(range(0, 1 + date_diff('month', cohort_month,
        (SELECT max(month) FROM purchases)))) AS BIGINT) AS months_since
    FROM sizes)
SELECT grid.cohort_month, grid.months_since, any_value(grid.customers) AS customers,
       count(DISTINCT p.custno) AS active, coalesce(sum(p.amount), 0) AS amount
FROM grid
LEFT JOIN (SELECT * FROM purchases JOIN firsts USING (custno)) p
    ON p.cohort_month = grid.cohort_month AND date_diff('month', p.cohort_month, p.month) = grid.months_since
GROUP BY ALL
