-- The delivery details of each ERP order in clear text.
-- uses: order_delivery_details
SELECT src, order_no, web_code, coalesce(given_number, clear_text(buyer_number)) AS doc_number, street, province, city,
    district, note, shipping_mode, pickup_name
FROM order_delivery_details
