-- Skipped and reused fiscal numbers.
-- uses: live_headers
WITH used AS (
    SELECT src, split_part(xblnr, '-', 1) AS series, try_cast(split_part(xblnr, '-', 2) AS BIGINT) AS number,
        count(*) AS documents
    FROM live_headers WHERE xblnr SIMILAR TO '[A-Z0-9]+-[0-9]{1,18}' GROUP BY ALL
)
SELECT src, series, number + 1 AS first_no, lead(number) OVER (PARTITION BY src, series ORDER BY number) - 1 AS last_no,
    'GAP' AS finding, 0::BIGINT AS documents
FROM used QUALIFY first_no <= last_no
UNION ALL
SELECT src, series, number, number, 'REUSED', documents FROM used WHERE documents > 1
