-- Curated store sales of one run (load time 2023-09-10 10:23:10 UTC).
SELECT txnno,
       CAST(strptime(txndt, '%m-%d-%Y') AS DATE) AS txndt,
       custno,
       amt AS amount,
       category,
       coalesce(product, 'NA') AS product,
       city, state, spendby,
       TIMESTAMP '2023-09-10 10:23:10' AS loadts,
       DATE '2023-09-10' AS loaddt
FROM pos_txn
