-- The fine rule for every payment year, each computed as of 20 January of the next year.
WITH late AS (SELECT DISTINCT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago),
visits AS (SELECT DISTINCT ate_id, pac_run, esp_id FROM atencion),
base AS (
    SELECT l.ate_id, year(l.fecha_pago) AS anio, v.esp_id,
           (epoch_us(l.fecha_pago) - epoch_us(l.fecha_venc_pago))::HUGEINT AS us,
           date_sub('year', p.fecha_nacimiento, make_date(year(l.fecha_pago) + 1, 1, 20)) AS edad
    FROM late l
    JOIN visits v ON v.ate_id = l.ate_id
    JOIN paciente p ON p.pac_run = v.pac_run
    JOIN especialidad e ON e.esp_id = v.esp_id
),
rated AS (
    SELECT *,
        CASE WHEN edad < 65 THEN 100 WHEN edad BETWEEN 65 AND 70 THEN 98
             WHEN edad BETWEEN 71 AND 75 THEN 95 WHEN edad BETWEEN 76 AND 80 THEN 92
             WHEN edad BETWEEN 81 AND 85 THEN 90 WHEN edad BETWEEN 86 AND 120 THEN 80 END AS f100,
        CASE WHEN esp_id IN (100, 300) THEN 1200 WHEN esp_id = 200 THEN 1300
             WHEN esp_id IN (400, 900) THEN 1700 WHEN esp_id IN (500, 600) THEN 1900
             WHEN esp_id = 700 THEN 1100 WHEN esp_id = 1100 THEN 2000
             WHEN esp_id IN (1400, 1800) THEN 2300 END AS tarifa
    FROM base
),
fines AS (
    SELECT anio, (((tarifa * us * f100 * 2 + 86400000000) // 172800000000)::DECIMAL(38,0)
                  * 0.01)::DECIMAL(18,2) AS monto_multa
    FROM rated
)
SELECT anio::INTEGER AS anio, count(*)::BIGINT AS multas,
       count(*) FILTER (WHERE monto_multa IS NULL)::BIGINT AS multas_nulas,
       sum(monto_multa)::DECIMAL(28,2) AS monto_total
FROM fines GROUP BY anio
