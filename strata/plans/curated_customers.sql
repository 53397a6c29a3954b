-- Curated customers: one row per custno (NULL one group), highest age first,
-- ties broken by the remaining columns; load time 2023-09-10 10:23:10 UTC.
SELECT custno,
       CASE WHEN firstname IS NULL OR lastname IS NULL THEN NULL ELSE firstname || ' ' || lastname END AS fullname,
       age,
       CAST(2023 - age AS BIGINT) AS yearofbirth,
       coalesce(profession, 'not provided') AS profession,
       TIMESTAMP '2023-09-10 10:23:10' AS loadts,
       DATE '2023-09-10' AS loaddt
FROM (SELECT *, row_number() OVER (PARTITION BY custno ORDER BY age DESC NULLS LAST, firstname ASC NULLS LAST,
                                   lastname ASC NULLS LAST, profession ASC NULLS LAST) AS rn
      FROM consumer_raw) ranked
WHERE rn = 1
