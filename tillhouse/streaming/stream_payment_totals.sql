-- Daily card totals by status once every report has arrived.
-- uses: parsed_reports
WITH best AS (
    SELECT *, coalesce(net, 0) + coalesce(tax, 0) AS amount FROM parsed_reports WHERE created IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY coalesce(transaction_status, 'INITIALIZED') = 'INITIALIZED', loaded_at DESC,
            transaction_status DESC NULLS LAST, created DESC, amount DESC
    )
)
SELECT created_utc::DATE AS pay_date, transaction_status, count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM best GROUP BY ALL
