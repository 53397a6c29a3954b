-- Distinct mobile events per quarter-degree cell and activity.
SELECT floor(lon * 4) / 4 AS cell_lon, floor(lat * 4) / 4 AS cell_lat, activity,
       count(DISTINCT txnno) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM mobile_year_rows
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
