-- How each patient pays visit bills.
WITH b AS (
    SELECT p.*, v.pac_run,
           CASE WHEN p.fecha_pago > p.fecha_venc_pago
                THEN (epoch_us(p.fecha_pago) - epoch_us(p.fecha_venc_pago))::DOUBLE / 86400000000 END AS d
    FROM (SELECT DISTINCT * FROM pago_atencion) p
    JOIN (SELECT DISTINCT ate_id, pac_run FROM atencion) v ON v.ate_id = p.ate_id
)
SELECT pac_run::BIGINT AS pac_run, count(*)::BIGINT AS cuentas,
       count(*) FILTER (WHERE fecha_pago > fecha_venc_pago)::BIGINT AS tarde,
       count(*) FILTER (WHERE fecha_pago IS NULL)::BIGINT AS impagas,
       avg(d) AS dias_promedio_tarde, max(d) AS max_dias_tarde
FROM b GROUP BY pac_run
