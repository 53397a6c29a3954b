-- Raw customer table: the master file rows.
SELECT custno, firstname, lastname, age, profession FROM consumer_raw
