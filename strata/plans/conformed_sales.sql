-- Each store sale once: the line of the latest landing file, with one spelling per category and payment method.
SELECT * EXCLUDE (place, landed, src_file)
FROM (
    SELECT *, count(*) OVER (PARTITION BY txnno) AS lines,
           row_number() OVER (PARTITION BY txnno ORDER BY landed DESC NULLS LAST, src_file DESC, txndt NULLS LAST,
               custno NULLS LAST, amount NULLS LAST, category NULLS LAST, product NULLS LAST, city NULLS LAST,
               state NULLS LAST, spendby NULLS LAST) AS place
    FROM (
        SELECT txnno, CAST(strptime(txndt, '%m-%d-%Y') AS DATE) AS txndt, custno, amt AS amount,
               lower(trim(category)) AS category, coalesce(product, 'NA') AS product, city, state,
               lower(trim(spendby)) AS spendby, src_file,
               try_strptime(regexp_extract(src_file, '(\d{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d') AS landed
        FROM pos_txn))
WHERE place = 1
