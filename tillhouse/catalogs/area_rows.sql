-- Live floor area rows with both forms of their date read.
-- uses: live_lookups
SELECT src, area.*,
    CASE WHEN area.anio BETWEEN 1 AND 9999 THEN try(make_date(area.anio, area.mes, 1)) END AS named_month,
    CASE
        WHEN area.id_tiempo BETWEEN 10000 AND 99999999
        THEN try(make_date(area.id_tiempo // 10000, area.id_tiempo // 100 % 100, area.id_tiempo % 100))
    END AS named_day
FROM live_lookups WHERE kind = 'area'
