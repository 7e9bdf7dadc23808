-- EC web orders against their promised delivery days.
-- uses: web_order_tariffs, live_orders, live_flow
WITH promises AS (
    SELECT code, make_timestamp(epoch_us(min(created_ts)))::DATE AS ordered_on, max(max_days) AS promised_days
    FROM web_order_tariffs GROUP BY code HAVING promised_days IS NOT NULL
),
followed AS (
    SELECT p.*, max(r.linked_on) AS delivered_on, count(o.vbeln) AS erp_lines
    FROM promises p
    LEFT JOIN live_orders o ON o.src = 'EC' AND o.bstnk = p.code
    LEFT JOIN live_flow r ON r.src = 'EC' AND r.vbtyp_n = 'R' AND r.vbelv = o.vbeln
    GROUP BY ALL
)
SELECT code, ordered_on, promised_days, delivered_on,
    CASE
        WHEN erp_lines = 0 THEN 'NOT_IN_ERP'
        WHEN delivered_on IS NULL THEN 'UNDELIVERED'
        WHEN delivered_on <= ordered_on + promised_days THEN 'ON_TIME'
        ELSE 'LATE'
    END AS outcome,
    CASE outcome WHEN 'LATE' THEN delivered_on - (ordered_on + promised_days) WHEN 'ON_TIME' THEN 0 END::INT
        AS days_late
FROM followed
