-- Ordered against collected value per payment ticket.
-- uses: live_orders, parsed_reports
WITH order_side AS (
    SELECT zzidpago AS ticket, sum(coalesce(netwr, 0) + coalesce(mwsbp, 0))::DECIMAL(28, 2) AS ordered
    FROM live_orders WHERE src = 'EC' GROUP BY 1
),
charges AS (
    SELECT ticket_number AS ticket, transaction_id, transaction_type, max(coalesce(net, 0) + coalesce(tax, 0)) AS amount
    FROM parsed_reports WHERE transaction_status = 'APPROVAL' AND transaction_type IN ('SALE', 'VOID', 'REFUND')
    GROUP BY ALL
),
card_side AS (
    SELECT ticket, sum(if(transaction_type = 'SALE', amount, -amount))::DECIMAL(28, 2) AS collected
    FROM charges GROUP BY 1
)
SELECT ticket, ordered, collected, CASE
    WHEN ordered = collected THEN 'MATCHED'
    WHEN ordered <> collected THEN 'DIFFERENT'
    WHEN ordered IS NULL THEN 'NO_ORDER'
    ELSE 'NO_PAYMENT'
END AS outcome
FROM order_side FULL JOIN card_side USING (ticket) WHERE ticket NOT IN ('', 'NULL')
