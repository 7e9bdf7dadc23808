-- The delivery details of each ERP order, with both sources of its document number.
-- uses: live_orders, latest_centres
WITH places AS (
    SELECT src, geo.* FROM live_lookups WHERE kind = 'geo' QUALIFY row_id = max(row_id) OVER (PARTITION BY src, geo.code)
), points AS (
    SELECT src, pickup.* FROM live_lookups WHERE kind = 'pickup'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY src, pickup.code)
), newest AS (
    SELECT *, [e.pickup FOR e IN entries IF e.pickup IS NOT NULL][1] AS point FROM web_orders
    QUALIFY row_number() OVER (PARTITION BY src, code ORDER BY modified_ts DESC, pk DESC) = 1
)
SELECT w.src, vbeln AS order_no, bstnk AS web_code, w.address.doc_number AS given_number,
    w.buyer.doc_number AS buyer_number, coalesce(w.address.street, p.street) AS street,
    coalesce((SELECT name FROM places WHERE src = w.src AND code = w.address.province),
        (SELECT name FROM places WHERE src = w.src AND code = p.province)) AS province,
    coalesce((SELECT name FROM places WHERE src = w.src AND code = w.address.city),
        (SELECT name FROM places WHERE src = w.src AND code = p.city)) AS city,
    coalesce((SELECT name FROM places WHERE src = w.src AND code = w.address.district),
        (SELECT name FROM places WHERE src = w.src AND code = p.district)) AS district,
    w.address.note AS note,
    (SELECT any_value(t.tariff.delivery_mode) FROM live_lookups t JOIN places g ON g.src = t.src AND g.zone = t.tariff.zone
        WHERE t.kind = 'tariff' AND t.src = w.src AND t.tariff.delivery_mode = w.delivery_mode
            AND g.code IN (w.address.city, w.address.district)) AS shipping_mode,
    c.name AS pickup_name
FROM (SELECT DISTINCT src, vbeln, bstnk FROM live_orders) o
JOIN newest w ON w.src = o.src AND w.code = o.bstnk
LEFT JOIN points p ON p.src = w.src AND p.code = w.point
LEFT JOIN latest_centres c ON c.src = w.src AND c.werks = p.werks
