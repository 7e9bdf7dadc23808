-- Days from order to handover per carrier and month.
-- uses: live_orders, delivery_milestones
SELECT carrier, date_trunc('month', created_on)::DATE AS month_start, count(*) AS line_count,
    avg(delivered_on - created_on) AS mean_days,
    list_sort(list(delivered_on - created_on))[(count(*) + 1) // 2]::INT AS median_days,
    list_sort(list(delivered_on - created_on))[(count(*) * 9 + 9) // 10]::INT AS p90_days,
    max(delivered_on - created_on)::INT AS max_days
FROM delivery_milestones JOIN live_orders USING (vbeln, posnr)
WHERE src = 'EC' AND delivered_on >= created_on
GROUP BY 1, 2
