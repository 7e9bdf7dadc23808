-- The country catalog.
-- uses: live_lookups
SELECT src, country.land1, country.landx50 AS country_name, country.natio50 AS nationality,
    CASE src WHEN 'PE' THEN country.waers END AS currency
FROM live_lookups WHERE kind = 'country'
