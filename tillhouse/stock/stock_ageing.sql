-- Stock on hand by age, found by letting all issues use up the receipts one by one, oldest first.
-- uses: dated_movements
WITH queue AS (
    SELECT src, werks, matnr, posted_on, DATE '2023-04-30' - posted_on AS age, if(direction = 1, menge, 0) AS received,
        sum(received) OVER (product ORDER BY posted_on ROWS UNBOUNDED PRECEDING) - sum(menge - received) OVER product
            AS uncovered
    FROM dated_movements
    WHERE live AND posted_on <= DATE '2023-04-30' AND werks IS NOT NULL AND matnr <> '' AND menge > 0
    WINDOW product AS (PARTITION BY src, werks, matnr)
),
remains AS (SELECT *, least(received, uncovered) AS units FROM queue WHERE units > 0)
SELECT src, werks, matnr, sum(units)::DECIMAL(28, 3) AS on_hand,
    sum(if(age <= 90, units, 0))::DECIMAL(28, 3) AS up_to_90,
    sum(if(age BETWEEN 91 AND 365, units, 0))::DECIMAL(28, 3) AS up_to_365,
    sum(if(age > 365, units, 0))::DECIMAL(28, 3) AS over_365,
    min(posted_on) AS oldest_on
FROM remains GROUP BY ALL
