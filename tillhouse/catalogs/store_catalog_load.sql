-- The storage locations of both sources.
-- uses: live_lookups
WITH locations AS (SELECT src, storage.* FROM live_lookups WHERE kind = 'storage'),
concepts AS (SELECT concept.* FROM live_lookups WHERE kind = 'concept' AND src = 'EC')
SELECT s.src, s.werks, s.lgort, s.lgobe AS name, c.name AS store_type, 'SAP' AS origin
FROM locations s LEFT JOIN concepts c ON c.werks = s.werks AND left(c.almacen, 4) = s.lgort
WHERE s.src = 'EC'
UNION
SELECT src, werks, 'ND', 'NO DEFINIDO', 'NO DEFINIDO', 'SAP' FROM locations WHERE src = 'EC'
UNION
SELECT src, NULL, budget.almacen, budget.name, NULL, 'JDE' FROM live_lookups
WHERE kind = 'budget' AND src = 'EC' AND budget.almacen NOT IN (SELECT lgort FROM locations WHERE src = 'EC')
UNION
SELECT src, werks, lgort, lgobe, NULL, 'SAP' FROM locations
WHERE src = 'PE' AND lgobe NOT IN ('NO USAR', 'DETERIORADOS')
