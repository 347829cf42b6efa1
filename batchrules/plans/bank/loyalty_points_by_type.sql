-- Loyalty points of 2025 per customer type: customers, credit and points awarded.
WITH credits AS (
    SELECT DISTINCT * FROM credito_cliente
    WHERE fecha_solic_cred >= DATE '2025-01-01' AND fecha_solic_cred < DATE '2026-01-01'
),
totals AS (SELECT nro_cliente, sum(monto_solicitado) AS total FROM credits GROUP BY nro_cliente),
points AS (
    SELECT tc.nombre_tipo_cliente AS tipo_cliente, t.total,
        (t.total::HUGEINT // 100000) * CASE
            WHEN tc.nombre_tipo_cliente = 'Trabajadores independientes' THEN
                CASE WHEN t.total < 1000000 THEN 1300 WHEN t.total <= 3000000 THEN 1500 ELSE 1750 END
            ELSE 1200 END AS pts
    FROM cliente c
    JOIN tipo_cliente tc ON tc.cod_tipo_cliente = c.cod_tipo_cliente
    JOIN totals t ON t.nro_cliente = c.nro_cliente
)
SELECT tipo_cliente, count(*)::BIGINT AS clientes, sum(total)::DECIMAL(30,0) AS monto_solic_creditos,
       sum(pts)::BIGINT AS monto_pesos_todosuma,
       count(*) FILTER (WHERE pts IS NULL)::BIGINT AS sin_puntos
FROM points GROUP BY tipo_cliente
