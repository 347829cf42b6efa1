-- Payments per due year and delay bracket.
WITH p AS (
    SELECT DISTINCT * FROM pago_atencion
),
d AS (
    SELECT year(fecha_venc_pago) AS anio, fecha_pago,
           epoch_us(fecha_pago) - epoch_us(fecha_venc_pago) AS us
    FROM p
)
SELECT anio::INTEGER AS anio,
       CASE WHEN fecha_pago IS NULL THEN 'impago' WHEN us < 0 THEN 'antes' WHEN us = 0 THEN 'al_vencer'
            WHEN us <= 86400000000 THEN '0-1' WHEN us <= 7 * 86400000000 THEN '1-7'
            WHEN us <= 30 * 86400000000 THEN '7-30' WHEN us <= 365 * 86400000000 THEN '30-365'
            ELSE '365+' END AS tramo,
       count(*)::BIGINT AS pagos
FROM d GROUP BY 1, 2
