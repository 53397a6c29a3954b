-- Mobile rows per year table and dropped, with clamped counts.
WITH routed AS (
  SELECT CASE WHEN year(dt) IN (2021, 2022) THEN CAST(year(dt) AS VARCHAR)
              WHEN year(CASE WHEN dt > DATE '2023-09-10' THEN DATE '2023-09-10' ELSE dt END) = 2023 THEN '2023'
              ELSE 'dropped' END AS bucket,
         year(dt) NOT IN (2021, 2022) AND dt > DATE '2023-09-10' AS was_clamped
  FROM mobile_txn),
buckets AS (SELECT * FROM (VALUES ('2021'), ('2022'), ('2023'), ('dropped')) b(bucket))
SELECT b.bucket, CAST(count(r.bucket) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.was_clamped AND r.bucket = '2023') AS BIGINT) AS clamped
FROM buckets b LEFT JOIN routed r ON r.bucket = b.bucket
GROUP BY b.bucket
