SELECT order_no, sum(cost)::DECIMAL(28, 2) AS cost
FROM purchases
WHERE order_no IS NOT NULL
GROUP BY order_no
HAVING count(*) > 1
