-- Each cohort's accounts and orders in every month since its first.
WITH newest AS (
    SELECT *, date_trunc('month', created_ts)::DATE AS month FROM web_orders
    QUALIFY row_number() OVER (PARTITION BY src, code ORDER BY modified_ts DESC, pk DESC) = 1
), placed AS (
    SELECT * FROM newest
    WHERE user_pk IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' AND month < DATE '2023-05-01'
), accounts AS (
    SELECT src, user_pk, min(month) AS cohort_month FROM placed GROUP BY ALL
), account_months AS (
    SELECT src, user_pk, cohort_month, months_since,
        count(*) FILTER (date_diff('month', cohort_month, month) = months_since) AS now,
        count(*) FILTER (date_diff('month', cohort_month, month) <= months_since) AS so_far
    FROM (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2023-04-01')))::INT AS months_since
        FROM accounts
    ) JOIN placed USING (src, user_pk)
    GROUP BY src, user_pk, cohort_month, months_since
)
SELECT src, cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (now > 0) AS active_accounts,
    sum(now)::BIGINT AS order_count, count(*) FILTER (so_far > 1) AS repeat_accounts, avg((now > 0)::INT) AS retention
FROM account_months GROUP BY src, cohort_month, months_since
