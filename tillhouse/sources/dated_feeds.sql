-- The stock and cost extracts with their date read.
SELECT *,
    CASE WHEN fecha SIMILAR TO '[0-9]{8}' AND fecha >= '0001' THEN try_strptime(fecha, '%Y%m%d')::DATE END AS feed_date
FROM cost_feeds
