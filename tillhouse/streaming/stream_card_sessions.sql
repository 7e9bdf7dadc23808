-- Bursts of declined attempts once every report has arrived.
WITH tries AS (
    SELECT DISTINCT transaction_id, masked_credit_card AS card_mask, created, transaction_status FROM card_payments
    WHERE transaction_type = 'SALE' AND transaction_status IN ('APPROVAL', 'DECLINED')
        AND created IS NOT NULL AND masked_credit_card IS NOT NULL
),
paused AS (
    SELECT *, epoch_us(created) - lag(epoch_us(created)) OVER (PARTITION BY card_mask ORDER BY created) AS pause
    FROM tries
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY card_mask ORDER BY created) AS session FROM paused
)
SELECT card_mask, min(created) AS started_at, max(created) AS ended_at, count(*) AS attempts,
    count(*) FILTER (transaction_status = 'DECLINED') AS declined
FROM numbered GROUP BY card_mask, session HAVING declined >= 3
