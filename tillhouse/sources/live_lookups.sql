-- Lookup rows of the live tenants and language.
SELECT * FROM lookups WHERE spras = 'S' AND (src, mandt) IN (('EC', '300'), ('PE', '400'))
