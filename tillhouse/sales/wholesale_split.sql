-- The wholesale part of the lines of Peru and Bolivia.
-- uses: signed_sales, ledger_real_cost
SELECT vbeln, posnr,
    (land1 = 'PE' AND werks[:2] IN ('CP', 'CF', 'CT', 'CV') AND fkart IN (
        -- The billing types that wholesale uses.
        'ZNCD', 'ZNCL', 'ZNCP', 'ZNCB', 'ZFMY', 'ZNCQ', 'ZFIN', 'ZNDV', 'S1', 'ZFRG', 'ZANF', 'S2', 'ZFVG', 'ZNCV',
        'ZFXT', 'ZFXI', 'ZFXX', 'ZINT', 'ZNCI'
    )) IS TRUE AS wholesale,
    if(wholesale, qty, 0) AS wholesale_qty, if(wholesale, net, 0) AS wholesale_net,
    if(wholesale, cost, 0) AS wholesale_cost, if(wholesale, real_cost, 0) AS wholesale_real_cost
FROM signed_sales JOIN ledger_real_cost USING (src, vbeln, posnr) WHERE src = 'PE'
