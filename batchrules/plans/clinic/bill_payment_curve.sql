-- Share of each year's visit bills paid within each number of days, open bills censored at 2026-01-20.
WITH bills AS (
    SELECT year(a.fecha_atencion) AS anio,
           coalesce(p.fecha_pago::DATE <= DATE '2026-01-20', false) AS pagada,
           greatest(0, CASE WHEN p.fecha_pago::DATE <= DATE '2026-01-20' THEN p.fecha_pago::DATE
                            ELSE DATE '2026-01-20' END - a.fecha_atencion) AS dias
    FROM (SELECT DISTINCT ate_id, fecha_atencion FROM atencion) a
    JOIN (SELECT DISTINCT ate_id, fecha_pago FROM pago_atencion) p USING (ate_id)
    WHERE a.fecha_atencion <= DATE '2026-01-20'
),
days AS (SELECT anio, dias, count(*) AS n, count(*) FILTER (pagada) AS pagadas FROM bills GROUP BY anio, dias),
pending AS (SELECT *, sum(n) OVER (PARTITION BY anio ORDER BY dias DESC) AS pendientes FROM days)
SELECT anio::INTEGER AS anio, dias::INTEGER AS dias, pendientes::BIGINT AS pendientes, pagadas::BIGINT AS pagadas,
       1 - product(1 - pagadas / pendientes) OVER (PARTITION BY anio ORDER BY dias) AS proporcion_pagada
FROM pending WHERE pagadas > 0
