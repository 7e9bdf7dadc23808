-- Distinct order lines of the live tenants.
-- uses: dated_orders
SELECT DISTINCT * FROM dated_orders WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
