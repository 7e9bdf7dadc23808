-- The sales fact of both sources.
-- uses: sales_fact_ec_load, sales_fact_pe_load
SELECT 'EC' AS src, * FROM sales_fact_ec_load UNION ALL BY NAME SELECT 'PE' AS src, * FROM sales_fact_pe_load
