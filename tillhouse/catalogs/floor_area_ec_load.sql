-- Daily floor area per EC centre.
-- uses: live_lookups, area_rows
WITH ec AS (SELECT *, if(feed = 'HIST', named_day, named_month) AS first_day FROM area_rows WHERE src = 'EC'),
figures AS (
    SELECT DISTINCT werks, first_day, coalesce(COLUMNS('^metros'), 0)::DECIMAL(28, 2)
    FROM ec a
    WHERE day(first_day) = 1
        AND werks IN (SELECT centre.werks FROM live_lookups WHERE kind = 'centre' AND centre.origin IN ('SAP', 'JDE'))
        AND (feed IN ('OWN', 'HIST') OR feed = 'ALL' AND NOT EXISTS (
            FROM ec o WHERE o.feed = 'OWN' AND o.werks = a.werks AND o.anio = a.anio AND o.mes = a.mes
        ))
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), last_day(max(first_day)), INTERVAL 1 DAY))::DATE AS area_date
    FROM figures
)
SELECT werks, area_date, metros, metros_ex, metros_bo
FROM calendar LEFT JOIN figures ON first_day = date_trunc('month', area_date)
