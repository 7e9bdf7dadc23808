-- Billing lines missed by each length of reprocess window.
-- uses: headed_lines
WITH trials AS (
    SELECT src, make_timestamp(epoch_us(greatest(loaded_at, header_loaded_at)))::DATE - sale_date AS delay,
        unnest([0, 1, 3, 7, 15, 30, 60, 90, 180]) AS window_days
    FROM headed_lines WHERE sale_date IS NOT NULL
)
SELECT src, window_days, count(*) AS line_count, count(*) FILTER (delay > window_days) AS missed,
    missed / line_count AS missed_share
FROM trials GROUP BY src, window_days
