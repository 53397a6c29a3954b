-- Transaction numbers that arrive more than once.
SELECT txnno,
       count(*) AS copies,
       count(DISTINCT src_file) AS files,
       min(src_file) AS first_file,
       max(src_file) AS last_file,
       count(DISTINCT (txndt, custno, amt, category, product, city, state, spendby)) = 1 AS same_content
FROM pos_txn
GROUP BY txnno
HAVING count(*) >= 2
