-- The roster selection applied to every calendar year with visits.
WITH years AS (SELECT DISTINCT year(fecha_atencion) AS anio FROM atencion),
counts AS (
    SELECT med_run, year(fecha_atencion) AS anio, count(DISTINCT ate_id) AS n
    FROM atencion GROUP BY ALL
),
totals AS (
    SELECT y.anio, m.med_run, m.uni_id, coalesce(c.n, 0) AS total,
           m.uni_id IN (SELECT uni_id FROM unidad) AS listed
    FROM years y CROSS JOIN medico m
    LEFT JOIN counts c ON c.med_run = m.med_run AND c.anio = y.anio
),
peaks AS (SELECT anio, max(total) AS peak FROM totals GROUP BY anio)
SELECT p.anio::INTEGER AS anio, p.peak::BIGINT AS peak,
       count(*) FILTER (WHERE t.total = p.peak)::BIGINT AS en_peak,
       count(*) FILTER (WHERE t.listed AND t.total < p.peak)::BIGINT AS roster,
       count(*) FILTER (WHERE t.total = 0)::BIGINT AS sin_visitas
FROM peaks p JOIN totals t ON t.anio = p.anio
GROUP BY p.anio, p.peak
