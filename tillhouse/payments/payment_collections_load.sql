-- The collections fact.
-- uses: cleaned_reports, payment_media, live_lookups
WITH shifted AS (
    SELECT *, if(ticket_number = 'NULL', 'ND', ticket_number) AS ticket,
        created_utc + to_hours(if(hour(created_utc) < 5, 19, -5)) AS local_time
    FROM cleaned_reports
)
SELECT DISTINCT concat(ticket, strftime(local_time, '%Y-%m-%d %H:%M:%S'), masked_credit_card) AS order_key, ticket,
    local_time::DATE AS pay_date, strftime(local_time, '%H:%M:%S') AS pay_time,
    nullif(transaction_type, 'NULL') AS transaction_type, transaction_status,
    nullif(response_text, 'NULL') AS response_text, ip, m.card_mask, m.card_type, m.brand, m.bank,
    (SELECT DISTINCT 'EC' FROM live_lookups WHERE kind = 'country' AND src = 'EC' AND country.land1 = 'EC') AS land1,
    CASE WHEN currency_code IN (
        SELECT "label".code FROM live_lookups WHERE kind = 'label' AND src = 'EC' AND "label".domname = 'WAERS'
    ) THEN currency_code END AS currency,
    net::DOUBLE AS net, (r.net + tax)::DOUBLE AS total, ice::DOUBLE AS ice, 12 AS tax_percent
FROM shifted r
LEFT JOIN payment_media m ON m.card_mask = r.card_mask AND m.card_type = r.card_type AND m.brand = r.brand
