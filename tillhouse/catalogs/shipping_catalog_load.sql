-- The shipping catalog of EC web orders. It needs a function clear_text(cipher).
-- uses: live_lookups, latest_places, web_order_tariffs
WITH points AS (
    SELECT pickup.* FROM live_lookups WHERE kind = 'pickup' AND src = 'EC'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY pickup.code)
),
per_entry AS (SELECT *, unnest(if(len(entries) > 0, entries, [NULL])).pickup AS pickup FROM web_order_tariffs)
SELECT DISTINCT w.code, w.status,
    coalesce(w.address.name, w.buyer.name) AS recipient,
    coalesce(w.address.email, w.buyer.email) AS email,
    coalesce(w.address.doc_number, clear_text(w.buyer.doc_number)) AS doc_number,
    coalesce(clear_text(w.address.phone), w.buyer.mobile) AS phone,
    coalesce(w.address.street, p.street) AS street,
    coalesce(ap.name, pp.name) AS province, coalesce(ac.name, pc.name) AS city, coalesce(ad.name, pd.name) AS district,
    w.zone, coalesce(pc.zone, pd.zone) AS pickup_zone, min_days, max_days, price::DOUBLE AS price,
    p.werks AS pickup_werks, strftime(make_timestamp(epoch_us(created_ts)), '%H:%M:%S') AS order_time
FROM per_entry w
LEFT JOIN points p ON p.code = w.pickup
LEFT JOIN latest_places ap ON ap.code = w.address.province
LEFT JOIN latest_places ac ON ac.code = w.address.city
LEFT JOIN latest_places ad ON ad.code = w.address.district
LEFT JOIN latest_places pp ON pp.code = p.province
LEFT JOIN latest_places pc ON pc.code = p.city
LEFT JOIN latest_places pd ON pd.code = p.district
