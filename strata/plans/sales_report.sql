-- Conformed sales per month, state and category, with subtotals and the same month of the year before.
, report AS (
    SELECT CASE grouping(month, state, category) WHEN 0 THEN 'category' WHEN 1 THEN 'state' WHEN 3 THEN 'month'
           ELSE 'all' END AS level,
           month, state, category, count(*) AS sales, sum(amount) AS amount, count(DISTINCT custno) AS customers
    FROM (SELECT *, CAST(date_trunc('month', txndt) AS DATE) AS month FROM conformed_sales)
    GROUP BY GROUPING SETS ((month, state, category), (month, state), (month), ()))
SELECT now.*, ago.amount AS amount_year_ago
FROM report now
LEFT JOIN report ago ON ago.level = now.level AND ago.month + INTERVAL 12 MONTH = now.month
    AND ago.state IS NOT DISTINCT FROM now.state AND ago.category IS NOT DISTINCT FROM now.category
