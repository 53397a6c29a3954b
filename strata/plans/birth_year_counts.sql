-- Curated customers per derived birth year.
WITH best AS (
  SELECT *, row_number() OVER (PARTITION BY custno ORDER BY age DESC NULLS LAST, firstname ASC NULLS LAST,
                               lastname ASC NULLS LAST, profession ASC NULLS LAST) AS rn
  FROM consumer_raw)
SELECT CAST(2023 - age AS BIGINT) AS yearofbirth,
       count(*) AS customers,
       count(*) FILTER (WHERE profession IS NULL) AS not_provided,
       count(*) FILTER (WHERE firstname IS NULL OR lastname IS NULL) AS null_names
FROM best WHERE rn = 1
GROUP BY 1
