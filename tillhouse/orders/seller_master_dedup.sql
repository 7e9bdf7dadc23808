-- One staff record per source and tax id.
-- uses: live_partners
SELECT src, hex(tax_id) AS seller_id, partner_no,
    CASE WHEN erdat SIMILAR TO '[0-9]{8}' AND erdat >= '0001'
        THEN try_strptime(erdat, '%Y%m%d')::DATE END AS registered_on,
    count(*) OVER person AS records
FROM live_partners WHERE kind = 'STAFF'
WINDOW person AS (PARTITION BY src, tax_id)
QUALIFY partner_no = min(partner_no) OVER person
