-- Store and web purchases per customer number of the master, the conformed sales and the web orders.
SELECT custno, EXISTS (SELECT 1 FROM consumer_raw m WHERE m.custno = c.custno) AS in_master,
       coalesce(store_sales, 0) AS store_sales, coalesce(store_amount, 0) AS store_amount, last_sale,
       CAST(coalesce(web_items, 0) AS BIGINT) AS web_items, CAST(coalesce(web_amount, 0) AS BIGINT) AS web_amount
FROM (SELECT custno FROM consumer_raw UNION SELECT custno FROM conformed_sales
      UNION SELECT customerid FROM online_orders) c
LEFT JOIN (SELECT custno, count(*) AS store_sales, sum(amount) AS store_amount, max(txndt) AS last_sale
           FROM conformed_sales GROUP BY custno) s USING (custno)
LEFT JOIN (SELECT customerid AS custno, count(*) AS web_items, sum(p.productprice) AS web_amount
           FROM (SELECT customerid, unnest(products) AS p FROM online_orders) GROUP BY customerid) w USING (custno)
WHERE custno IS NOT NULL
