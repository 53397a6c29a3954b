-- Business date from the last eight characters of each extract file name, strictly yyyyMMdd.
WITH names AS (SELECT DISTINCT file_name, right(file_name, 8) AS tail FROM cust_extract_lines),
parsed AS (
  SELECT file_name, tail,
         CASE WHEN regexp_matches(tail, '^[0-9]{8}$') THEN CAST(try_strptime(tail, '%Y%m%d') AS DATE) END AS d
  FROM names)
SELECT file_name,
       CASE WHEN d IS NOT NULL AND strftime(d, '%Y%m%d') = tail THEN d END AS business_date,
       d IS NOT NULL AND strftime(d, '%Y%m%d') = tail AS valid
FROM parsed
