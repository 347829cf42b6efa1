-- Monthly visits per specialty against the same month one year earlier.
WITH monthly AS (
    SELECT esp_id, date_trunc('month', fecha_atencion)::DATE AS mes, count(DISTINCT ate_id) AS visitas
    FROM atencion GROUP BY 1, 2
)
SELECT m.esp_id::INTEGER AS esp_id, m.mes, e.nombre AS especialidad, m.visitas::BIGINT AS visitas,
       coalesce(p.visitas, 0)::BIGINT AS visitas_anio_previo,
       CASE WHEN coalesce(p.visitas, 0) = 0 THEN NULL
            ELSE (m.visitas - p.visitas)::DOUBLE / p.visitas END AS variacion
FROM monthly m
LEFT JOIN monthly p ON p.esp_id IS NOT DISTINCT FROM m.esp_id
                   AND p.mes = (m.mes - INTERVAL 12 MONTH)::DATE
LEFT JOIN especialidad e ON e.esp_id = m.esp_id
