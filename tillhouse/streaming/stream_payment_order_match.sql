-- The payments of each EC web order once everything has arrived.
SELECT o.*, count(DISTINCT p.transaction_id) AS payments, min(p.created) AS paid_at
FROM (SELECT DISTINCT code, ticket_number, created_ts FROM web_orders WHERE src = 'EC') o
LEFT JOIN card_payments p
    ON p.transaction_type = 'SALE' AND p.transaction_status = 'APPROVAL'
    AND p.ticket_number = o.ticket_number AND p.ticket_number NOT IN ('', 'NULL')
    AND epoch_us(p.created) BETWEEN epoch_us(o.created_ts) AND epoch_us(o.created_ts) + 3600000000
GROUP BY ALL
