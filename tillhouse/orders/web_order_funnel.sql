-- Web orders per month of creation and status reached.
WITH placed AS (
    SELECT src, code, min(created_ts) AS created, unnest(['PICKING', 'SHIPPED', 'COMPLETED', 'CANCELLED']) AS status
    FROM web_orders WHERE src IN ('EC', 'PE') GROUP BY src, code
),
saved AS (SELECT src, code, status, min(modified_ts) AS first_saved FROM web_orders GROUP BY ALL)
SELECT src, date_trunc('month', timezone('UTC', created))::DATE AS month_start, status, count(*) AS orders,
    count(first_saved) AS reached, avg(floor(epoch(first_saved)) - floor(epoch(created))) / 3600 AS mean_hours
FROM placed LEFT JOIN saved USING (src, code, status) GROUP BY ALL
