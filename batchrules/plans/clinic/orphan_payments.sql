-- Payment rows naming a visit missing from the visit table.
SELECT DISTINCT ate_id::BIGINT AS ate_id, fecha_venc_pago, fecha_pago
FROM pago_atencion WHERE ate_id NOT IN (SELECT ate_id FROM atencion)
