-- Parts of payments (up to 2026-01-20) and the oldest instalments they settle, per borrower.
WITH owned AS (
    SELECT c.nro_cliente, q.* FROM (SELECT DISTINCT * FROM cuota_credito_cliente) q
    JOIN (SELECT DISTINCT nro_solic_credito, nro_cliente FROM credito_cliente) c USING (nro_solic_credito)
),
paid AS (
    SELECT nro_cliente, fecha_pago_cuota AS fecha, nro_solic_credito AS credito, nro_cuota AS cuota,
           sum(monto_pagado) OVER w AS hasta, sum(monto_pagado) OVER w - monto_pagado AS desde
    FROM owned WHERE monto_pagado > 0 AND fecha_pago_cuota <= DATE '2026-01-20'
    WINDOW w AS (PARTITION BY nro_cliente ORDER BY fecha_pago_cuota, nro_solic_credito, nro_cuota)
),
owed AS (
    SELECT nro_cliente, nro_solic_credito AS credito, nro_cuota AS cuota,
           sum(valor_cuota) OVER w AS hasta, sum(valor_cuota) OVER w - valor_cuota AS desde
    FROM owned WHERE valor_cuota > 0
    WINDOW w AS (PARTITION BY nro_cliente ORDER BY fecha_venc_cuota, nro_solic_credito, nro_cuota)
),
debts AS (SELECT nro_cliente, max(hasta) AS total FROM owed GROUP BY nro_cliente),
parts AS (
    SELECT p.nro_cliente, p.fecha, p.credito AS pago_credito, p.cuota AS pago_cuota, o.credito, o.cuota,
           greatest(p.desde, o.desde) AS desde, least(p.hasta, o.hasta) AS hasta
    FROM paid p JOIN owed o ON o.nro_cliente = p.nro_cliente AND o.desde < p.hasta AND p.desde < o.hasta
    UNION ALL
    SELECT p.nro_cliente, p.fecha, p.credito, p.cuota, NULL, NULL, greatest(p.desde, coalesce(d.total, 0)), p.hasta
    FROM paid p LEFT JOIN debts d USING (nro_cliente) WHERE p.hasta > coalesce(d.total, 0)
)
SELECT nro_cliente::BIGINT AS nro_cliente,
       row_number() OVER (PARTITION BY nro_cliente ORDER BY desde)::BIGINT AS posicion,
       fecha AS fecha_pago, pago_credito::BIGINT AS pago_solic_credito, pago_cuota::INTEGER AS pago_nro_cuota,
       credito::BIGINT AS nro_solic_credito, cuota::INTEGER AS nro_cuota, (hasta - desde)::DECIMAL(20,0) AS monto
FROM parts
