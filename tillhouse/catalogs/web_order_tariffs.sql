-- Every version of an EC web order with the zone and tariff of its address.
-- uses: live_lookups, latest_places
WITH tariffs AS (
    SELECT tariff.* FROM live_lookups WHERE kind = 'tariff' AND src = 'EC'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tariff.zone, tariff.delivery_mode)
)
SELECT w.*, coalesce(c.zone, d.zone) AS zone, coalesce(ct.min_days, dt.min_days) AS min_days,
    coalesce(ct.max_days, dt.max_days) AS max_days, coalesce(ct.price, dt.price) AS price
FROM web_orders w
LEFT JOIN latest_places c ON c.code = w.address.city
LEFT JOIN latest_places d ON d.code = w.address.district
LEFT JOIN tariffs ct ON ct.zone = c.zone AND ct.delivery_mode = w.delivery_mode
LEFT JOIN tariffs dt ON dt.zone = d.zone AND dt.delivery_mode = w.delivery_mode
WHERE w.src = 'EC'
