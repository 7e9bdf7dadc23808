-- Recency, frequency and spend of identified EC customers.
-- uses: sales_base_ec, sales_parties_ec
WITH figures AS (
    SELECT customer_id, min(sale_date) AS first_on, (DATE '2023-04-30' - max(sale_date))::INT AS recency_days,
        count(DISTINCT vbeln) AS documents, sum(coalesce(net, 0))::DECIMAL(28, 2) AS net
    FROM sales_base_ec JOIN sales_parties_ec USING (vbeln, posnr)
    WHERE sale_date <= DATE '2023-04-30' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY documents) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS m_score
FROM figures
