-- Customer numbers held by two or more raw rows, and how those rows differ.
WITH per_row AS (
  SELECT custno, firstname, lastname, age, profession, count(*) AS n FROM consumer_raw GROUP BY ALL),
keyed AS (
  SELECT *, max(age) OVER (PARTITION BY custno) AS top FROM per_row)
SELECT custno,
       CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows,
       count(DISTINCT age) AS ages,
       max(age) AS max_age,
       count(*) FILTER (WHERE age IS NOT DISTINCT FROM top) >= 2 AS tied_top
FROM keyed
GROUP BY custno
HAVING sum(n) >= 2
