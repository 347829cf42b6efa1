-- 2025 late-payment fines per senior age band, with the undiscounted total.
WITH late AS (
    SELECT DISTINCT * FROM pago_atencion
    WHERE fecha_pago > fecha_venc_pago
      AND fecha_pago >= TIMESTAMP '2025-01-01' AND fecha_pago < TIMESTAMP '2026-01-01'
),
visits AS (SELECT DISTINCT ate_id, pac_run, esp_id FROM atencion),
base AS (
    SELECT l.ate_id, l.fecha_venc_pago, l.fecha_pago, v.esp_id, e.nombre AS especialidad_atencion,
           p.pac_run, p.dv_run, p.pnombre, p.snombre, p.apaterno, p.amaterno, p.fecha_nacimiento,
           (epoch_us(l.fecha_pago) - epoch_us(l.fecha_venc_pago))::HUGEINT AS us,
           date_sub('year', p.fecha_nacimiento, DATE '2026-01-20') AS edad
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
    SELECT *,
        (f100 * 0.01)::DECIMAL(3,2) AS factor,
        (((us * 200000 + 86400000000) // 172800000000)::DECIMAL(38,0) * 0.00001)::DECIMAL(12,5)
            AS dias_morosidad,
        (((tarifa * us * f100 * 2 + 86400000000) // 172800000000)::DECIMAL(38,0) * 0.01)
            ::DECIMAL(18,2) AS monto_multa,
        (((tarifa * us * 200 + 86400000000) // 172800000000)::DECIMAL(38,0) * 0.01)
            ::DECIMAL(18,2) AS sin_factor,
        concat(pnombre, ' ', snombre, ' ', apaterno, ' ', amaterno) AS pac_nombre
    FROM rated
)
SELECT CASE WHEN edad < 65 THEN '<65' WHEN edad BETWEEN 65 AND 70 THEN '65-70'
            WHEN edad BETWEEN 71 AND 75 THEN '71-75' WHEN edad BETWEEN 76 AND 80 THEN '76-80'
            WHEN edad BETWEEN 81 AND 85 THEN '81-85' WHEN edad BETWEEN 86 AND 120 THEN '86-120'
            ELSE 'otra' END AS banda,
       count(*)::BIGINT AS multas, sum(monto_multa)::DECIMAL(28,2) AS monto_total,
       sum(CASE WHEN monto_multa IS NOT NULL THEN sin_factor END)::DECIMAL(28,2) AS sin_descuento
FROM fines GROUP BY 1
