-- The EC cities with their province and country.
-- uses: live_lookups
WITH ec AS (SELECT * FROM live_lookups WHERE src = 'EC')
SELECT n.country.land1, n.country.landx AS country_name, p.province.bland,
    upper(replace(p.province.bezei, 'ß', 'SS')).replace('’A', '').replace('’U', '') AS province_name,
    c.city.city_code, c.city.city_name
FROM ec n
JOIN ec p ON p.kind = 'province' AND p.province.land1 = n.country.land1
JOIN ec c ON c.kind = 'city' AND c.city.land1 = p.province.land1 AND c.city.bland = p.province.bland
WHERE n.kind = 'country' AND c.city.def_langu = 'S'
