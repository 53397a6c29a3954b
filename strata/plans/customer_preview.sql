-- First ten raw customers ordered by every column, NULLs last.
SELECT custno, firstname, lastname, age, profession
FROM consumer_raw
ORDER BY custno NULLS LAST, firstname NULLS LAST, lastname NULLS LAST, age NULLS LAST, profession NULLS LAST
LIMIT 10
