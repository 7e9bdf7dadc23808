-- One issuing bank per card mask, card type and brand.
-- uses: cleaned_reports
SELECT card_mask, card_type, brand, max(bank) AS bank FROM cleaned_reports GROUP BY ALL
