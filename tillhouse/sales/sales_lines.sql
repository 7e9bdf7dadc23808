-- The billing lines that count as sales.
-- uses: headed_lines
SELECT * FROM headed_lines WHERE src = 'EC' OR land1 IN ('PE', 'BO')
