-- The members of the four dimensions in one shape.
-- uses: live_partners, seller_master_dedup, latest_centres
WITH countries AS (
    SELECT src, country.land1, country.landx50 FROM live_lookups WHERE kind = 'country'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY src, country.land1)
)
SELECT dimension, src, code, name, category, tax_id, bukrs, vtweg, land1, country_name, group_name, brand, activity,
    microsite
FROM (
    SELECT 'CUSTOMER' AS dimension, src, partner_no AS code, hex(name1) AS name, ktokd AS category, hex(tax_id) AS tax_id
    FROM live_partners WHERE kind = 'CUSTOMER'
    UNION ALL BY NAME
    SELECT 'SELLER' AS dimension, src, partner_no AS code, hex(name1) AS name, seller_id AS tax_id
    FROM live_partners JOIN seller_master_dedup USING (src, partner_no) WHERE kind = 'STAFF'
    UNION ALL BY NAME
    SELECT 'CENTRE' AS dimension, src, werks AS code, name, concept AS category, bukrs, vtweg, land1,
        landx50 AS country_name
    FROM latest_centres LEFT JOIN countries USING (src, land1) WHERE werks IS NOT NULL
    UNION ALL BY NAME
    SELECT 'PRODUCT' AS dimension, src, matnr AS code, name, coalesce(grp, grp1) AS category,
        if(category = 'S', 'SERVICIOS', grp_name) AS group_name, brand, activity, microsite
    FROM products WHERE src IN ('EC', 'PE')
)
