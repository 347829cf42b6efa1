-- Late, on-time and unpaid visit payments per specialty and due year.
WITH b AS (
    SELECT p.*, v.esp_id
    FROM (SELECT DISTINCT * FROM pago_atencion) p
    JOIN (SELECT DISTINCT ate_id, esp_id FROM atencion) v ON v.ate_id = p.ate_id
),
g AS (
    SELECT esp_id, year(fecha_venc_pago) AS anio, count(*) AS pagos,
           count(*) FILTER (WHERE fecha_pago > fecha_venc_pago) AS tarde,
           count(*) FILTER (WHERE fecha_pago <= fecha_venc_pago) AS a_tiempo,
           count(*) FILTER (WHERE fecha_pago IS NULL) AS impagos
    FROM b GROUP BY 1, 2
)
SELECT esp_id::INTEGER AS esp_id, anio::INTEGER AS anio, pagos::BIGINT AS pagos, tarde::BIGINT AS tarde,
       a_tiempo::BIGINT AS a_tiempo, impagos::BIGINT AS impagos,
       CASE WHEN tarde + a_tiempo = 0 THEN NULL ELSE tarde::DOUBLE / (tarde + a_tiempo) END AS tasa_tarde
FROM g
