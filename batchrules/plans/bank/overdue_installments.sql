-- Instalments past due and unpaid at 2026-01-20.
WITH q AS (SELECT DISTINCT * FROM cuota_credito_cliente
           WHERE fecha_venc_cuota < DATE '2026-01-20' AND fecha_pago_cuota IS NULL),
c AS (SELECT DISTINCT nro_solic_credito, nro_cliente FROM credito_cliente)
SELECT q.nro_solic_credito::BIGINT AS nro_solic_credito, q.nro_cuota::INTEGER AS nro_cuota,
       c.nro_cliente::BIGINT AS nro_cliente, q.fecha_venc_cuota, q.valor_cuota,
       (DATE '2026-01-20' - q.fecha_venc_cuota)::INTEGER AS dias_atraso
FROM q LEFT JOIN c ON c.nro_solic_credito = q.nro_solic_credito
