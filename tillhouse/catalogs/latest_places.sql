-- The EC geo row loaded last for each code.
-- uses: live_lookups
SELECT geo.* FROM live_lookups WHERE kind = 'geo' AND src = 'EC'
QUALIFY row_id = max(row_id) OVER (PARTITION BY geo.code)
