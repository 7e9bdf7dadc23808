-- Runs of unchanged web cost.
-- uses: web_cost_source_pick
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY src, land1, matnr ORDER BY cost_date)
        - row_number() OVER (PARTITION BY src, land1, matnr, reprocess_cost ORDER BY cost_date) AS run
    FROM web_cost_source_pick WHERE reprocess_cost IS NOT NULL
)
SELECT src, land1, matnr, min(cost_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY src, land1, matnr ORDER BY valid_from) - 1 AS valid_to,
    reprocess_cost AS cost, count(*) AS days_seen
FROM numbered GROUP BY src, land1, matnr, reprocess_cost, run
