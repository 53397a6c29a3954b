-- Mobile rows routed to no year table, with the reason.
SELECT txnno, dt, hour, long, lat, net, provider, activity, postal_code, town_name,
       CASE WHEN dt IS NULL THEN 'null_date' ELSE 'year_' || CAST(year(dt) AS VARCHAR) END AS reason
FROM mobile_txn
WHERE dt IS NULL
   OR (year(dt) NOT IN (2021, 2022)
       AND year(CASE WHEN dt > DATE '2023-09-10' THEN DATE '2023-09-10' ELSE dt END) <> 2023)
