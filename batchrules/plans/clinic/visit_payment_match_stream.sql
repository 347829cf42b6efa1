SELECT ate_id, a.pac_run, a.fecha_atencion, p.fecha_venc_pago, p.fecha_pago,
       CASE WHEN a.visto AND p.visto THEN 'ambos' WHEN a.visto THEN 'sin_pago' ELSE 'sin_atencion' END AS estado
FROM (SELECT DISTINCT ate_id, pac_run, fecha_atencion, TRUE AS visto FROM atencion) a
FULL JOIN (SELECT DISTINCT *, TRUE AS visto FROM pago_atencion) p USING (ate_id)
