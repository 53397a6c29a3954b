-- Curated sale rows, distinct transactions and undated rows per landing-file date.
SELECT CAST(strptime(regexp_extract(src_file, '([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d') AS DATE) AS loaddt,
       count(*) AS rows,
       count(DISTINCT txnno) AS txns,
       count(*) FILTER (WHERE txndt IS NULL) AS null_dates
FROM pos_txn
GROUP BY 1
