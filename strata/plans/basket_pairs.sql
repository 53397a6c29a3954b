-- Pairs of products in one web order, with confidence both ways and lift.
WITH items AS (
    SELECT DISTINCT id, p.productname AS name
    FROM (SELECT id, unnest(products) AS p FROM (SELECT row_number() OVER () AS id, products FROM online_orders))
    WHERE p.productname IS NOT NULL),
held AS (SELECT name, count(*) AS n FROM items GROUP BY name),
pairs AS (SELECT a.name AS product_a, b.name AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.id = b.id AND a.name < b.name GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       baskets * CAST((SELECT count(DISTINCT id) FROM items) AS DOUBLE) / a.n / b.n AS lift
FROM pairs JOIN held a ON a.name = product_a JOIN held b ON b.name = product_b
