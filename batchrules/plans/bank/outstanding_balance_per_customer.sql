-- Unpaid instalment value per customer at 2026-01-20, overdue and not yet due.
WITH q AS (SELECT DISTINCT * FROM cuota_credito_cliente WHERE fecha_pago_cuota IS NULL),
c AS (SELECT DISTINCT nro_solic_credito, nro_cliente FROM credito_cliente),
per AS (
    SELECT c.nro_cliente,
           sum(CASE WHEN q.fecha_venc_cuota < DATE '2026-01-20' THEN q.valor_cuota END) AS vencido,
           sum(CASE WHEN q.fecha_venc_cuota >= DATE '2026-01-20' THEN q.valor_cuota END) AS por_vencer,
           count(*) AS impagas
    FROM q JOIN c ON c.nro_solic_credito = q.nro_solic_credito
    GROUP BY c.nro_cliente
)
SELECT cl.nro_cliente::BIGINT AS nro_cliente,
       coalesce(p.vencido, 0)::DECIMAL(20,0) AS vencido,
       coalesce(p.por_vencer, 0)::DECIMAL(20,0) AS por_vencer,
       coalesce(p.impagas, 0)::BIGINT AS cuotas_impagas
FROM cliente cl LEFT JOIN per p ON p.nro_cliente = cl.nro_cliente
