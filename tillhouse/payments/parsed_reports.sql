-- Gateway reports with their amounts read and their time in UTC.
SELECT *,
    make_timestamp(epoch_us(created)) AS created_utc,
    CASE WHEN subtotal_iva SIMILAR TO ' *-?[0-9]{1,13}(\.[0-9]{1,2})? *'
        THEN try_cast(subtotal_iva AS DECIMAL(20, 2)) END AS net,
    CASE WHEN iva_value SIMILAR TO ' *-?[0-9]{1,13}(\.[0-9]{1,2})? *'
        THEN try_cast(iva_value AS DECIMAL(20, 2)) END AS tax,
    CASE WHEN ice_value SIMILAR TO ' *-?[0-9]{1,13}(\.[0-9]{1,2})? *'
        THEN try_cast(ice_value AS DECIMAL(20, 2)) END AS ice
FROM card_payments
