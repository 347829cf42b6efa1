-- Visits up to 2026-01-20 still unpaid at the end of that day.
WITH v AS (SELECT DISTINCT * FROM atencion WHERE fecha_atencion <= DATE '2026-01-20'),
p AS (SELECT DISTINCT * FROM pago_atencion)
SELECT v.ate_id::BIGINT AS ate_id, v.pac_run::BIGINT AS pac_run, v.med_run::BIGINT AS med_run,
       v.fecha_atencion, p.fecha_venc_pago,
       CASE WHEN p.ate_id IS NULL THEN 'sin_registro' ELSE 'impago' END AS motivo
FROM v LEFT JOIN p ON p.ate_id = v.ate_id
WHERE p.ate_id IS NULL OR p.fecha_pago IS NULL OR p.fecha_pago >= TIMESTAMP '2026-01-21 00:00:00'
