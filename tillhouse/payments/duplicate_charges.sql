-- Amounts charged more than once on a ticket.
-- uses: parsed_reports
WITH moved AS (
    SELECT transaction_id, ticket_number AS ticket, transaction_type AS kind,
        max(coalesce(net, 0) + coalesce(tax, 0))::DECIMAL(28, 2) AS amount, min(created) AS created
    FROM parsed_reports WHERE transaction_status = 'APPROVAL' AND ticket_number NOT IN ('', 'NULL') GROUP BY ALL
),
doubled AS (
    SELECT ticket, amount, count(*) AS charges,
        (
            SELECT count(*) FROM moved r
            WHERE r.ticket = s.ticket AND r.amount = s.amount AND r.kind IN ('VOID', 'REFUND')
        ) AS reversals,
        min(created) AS first_charged_at, max(created) AS last_charged_at
    FROM moved s WHERE kind = 'SALE' AND amount > 0 GROUP BY ticket, amount HAVING charges > 1
)
SELECT *, (amount * greatest(charges - 1 - reversals, 0))::DECIMAL(28, 2) AS owed FROM doubled
