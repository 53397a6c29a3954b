-- Distinct rows across the mobile year tables (as_of 2023-09-10).
WITH routed AS (
  SELECT *,
         CASE WHEN year(dt) IN (2021, 2022) THEN CAST(year(dt) AS VARCHAR)
              WHEN year(CASE WHEN dt > DATE '2023-09-10' THEN DATE '2023-09-10' ELSE dt END) = 2023 THEN '2023'
              ELSE 'dropped' END AS bucket,
         CASE WHEN year(dt) IN (2021, 2022) THEN dt
              WHEN dt > DATE '2023-09-10' THEN DATE '2023-09-10' ELSE dt END AS rdt
  FROM mobile_txn)
SELECT DISTINCT CAST(txnno AS DECIMAL(38, 9)) AS txnno, rdt AS dt,
       rdt + CAST(hour AS TIME) AS ts,
       CASE WHEN long IS NULL OR lat IS NULL THEN NULL ELSE long END AS lon,
       CASE WHEN long IS NULL OR lat IS NULL THEN NULL ELSE lat END AS lat,
       net, provider, activity, postal_code, town_name,
       TIMESTAMP '2023-09-10 10:23:10' AS loadts, DATE '2023-09-10' AS loaddt
FROM routed
WHERE bucket <> 'dropped'
