-- Partners of the live tenants.
SELECT * FROM partners WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
