-- The EC sales document catalog. It needs a function clear_text(cipher).
-- uses: live_lookups, live_orders, live_headers, live_lines, delivery_milestones
WITH texts AS (SELECT row_id, "label".* FROM live_lookups WHERE kind = 'label' AND src = 'EC'),
both_kinds AS (
    SELECT 'PEDIDO' AS doc_kind, vbeln, posnr, order_date AS doc_date, created_on, erzet, vbtyp, auart AS doc_class,
        bstnk AS reference, matnr, zzestado AS status, packed_on, shipped_on, delivered_on, carrier
    FROM live_orders JOIN delivery_milestones USING (vbeln, posnr) WHERE src = 'EC'
    UNION ALL BY NAME
    SELECT 'VENTA' AS doc_kind, vbeln, posnr, sale_date AS doc_date, created_on, erzet, vbtyp, fkart AS doc_class,
        xblnr AS reference, matnr, fkart, zterm, vgbel AS ref_order, vgpos AS ref_posnr
    FROM live_headers LEFT JOIN live_lines USING (src, vbeln) WHERE src = 'EC'
)
SELECT doc_kind, vbeln, posnr, doc_date, created_on,
    erzet[1:2] || ':' || erzet[3:4] || ':' || erzet[5:6] AS created_time, doc_class, reference, matnr,
    (SELECT upper(arg_max_null(ddtext, row_id)) FROM texts WHERE domname = 'VBTYP' AND code[:1] = vbtyp[:1])
        AS type_text,
    status,
    (SELECT arg_max_null(ddtext, row_id) FROM texts WHERE domname = 'STATUS' AND code = status) AS status_text,
    packed_on, shipped_on, delivered_on, carrier,
    (SELECT arg_max_null(ddtext, row_id) FROM texts WHERE domname = 'FKART' AND code = fkart) AS class_text,
    (SELECT arg_max_null(ddtext, row_id) FROM texts WHERE domname = 'ZTERM' AND code = zterm) AS terms_text,
    ref_order, ref_posnr
FROM both_kinds
WHERE doc_date BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
