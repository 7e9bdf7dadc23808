-- Daily floor area per centre of the PE source.
-- uses: live_lookups, area_rows
SELECT DISTINCT a.werks, c.centre.land1,
    unnest(generate_series(date_trunc('month', named_day), last_day(named_day), INTERVAL 1 DAY))::DATE AS area_date,
    a.metros::DECIMAL(28, 2) AS metros
FROM area_rows a
JOIN live_lookups c ON c.kind = 'centre' AND c.src = 'PE' AND c.centre.werks = a.werks AND c.centre.bukrs = a.bukrs
WHERE a.src = 'PE' AND a.feed = 'PE'
    AND c.centre.land1 IN (SELECT country.land1 FROM live_lookups WHERE kind = 'country' AND src = 'PE')
