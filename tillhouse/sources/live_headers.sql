-- Billing headers of the live tenants.
-- uses: dated_headers
SELECT * FROM dated_headers WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
