-- The sign rule loaded last for each billing type.
-- uses: live_lookups
SELECT src, sign_rule.* FROM live_lookups
WHERE kind = 'sign_rule'
QUALIFY row_id = max(row_id) OVER (PARTITION BY src, sign_rule.fkart)
