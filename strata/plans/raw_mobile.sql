-- Raw mobile table: the landing rows without their file name.
SELECT txnno, dt, hour, long, lat, net, provider, activity, postal_code, town_name FROM mobile_txn
