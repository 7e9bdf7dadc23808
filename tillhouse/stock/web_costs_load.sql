-- The web costs of the sample's period.
-- uses: web_cost_source_pick
SELECT * FROM web_cost_source_pick WHERE cost_date BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
