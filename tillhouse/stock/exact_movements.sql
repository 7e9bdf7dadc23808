-- EC goods movements and ledger adjustments with decimal measures.
-- uses: dated_movements, live_ledger
SELECT posted_on, werks, nullif(lgort, '') AS lgort, nullif(matnr, '') AS matnr, nullif(lifnr, '') AS lifnr,
    nullif(mblnr, '') AS doc_no, mjahr AS doc_year, zeile AS doc_item, bwart AS movement, waers AS currency,
    direction * dmbtr AS cost, direction * menge AS qty,
    if(menge <> 0, (dmbtr * 100)::HUGEINT * 10000 // (menge * 1000)::HUGEINT * 0.001, 0) AS unit_cost,
    direction * salk3 AS stock_value
FROM dated_movements WHERE live AND src = 'EC'
UNION ALL
SELECT max(posted_on), max(werks), 'AJUS', max(matnr), nullif(max(lifnr), ''), belnr, gjahr, buzei,
    bukrs || gjahr || buzei, max(pswsl), sum(if(shkzg = 'H', -dmbtr, dmbtr)), 0, 0, 0
FROM live_ledger
WHERE src = 'EC' AND CASE awtyp
    WHEN 'MKPF' THEN h_blart = 'PR' AND buzid IN ('M', 'U')
    ELSE awtyp IN ('RMRP', 'PRCHG') AND buzid = 'M'
END
GROUP BY bukrs, belnr, gjahr, buzei
