-- Raw store-sale table: the landing rows without their file name.
SELECT txnno, txndt, custno, amt, category, product, city, state, spendby FROM pos_txn
