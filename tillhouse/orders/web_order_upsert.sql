-- The newest version of each web order.
SELECT src, code, pk, modified_ts, status, total_price::DECIMAL(28, 2) AS total_price, ticket_number
FROM web_orders
QUALIFY row_number() OVER (PARTITION BY src, code ORDER BY modified_ts DESC, pk DESC) = 1
