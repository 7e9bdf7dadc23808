-- Gateway reports with their medium in clear text. It needs a function clear_text(cipher).
-- uses: parsed_reports
SELECT * REPLACE (if(clear_text(card_type) SIMILAR TO 'NULL| *', NULL, clear_text(card_type)) AS card_type),
    masked_credit_card AS card_mask, if(payment_brand SIMILAR TO 'NULL| *', NULL, payment_brand) AS brand,
    nullif(clear_text(issuing_bank), 'NULL') AS bank
FROM parsed_reports
