-- The centre row loaded last for each code.
-- uses: live_lookups
SELECT src, centre.* FROM live_lookups
WHERE kind = 'centre'
QUALIFY row_id = max(row_id) OVER (PARTITION BY src, centre.werks)
