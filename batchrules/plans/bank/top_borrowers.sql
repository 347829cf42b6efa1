-- The 100 customers with the largest 2025 credit totals.
WITH c AS (
    SELECT DISTINCT * FROM credito_cliente
    WHERE fecha_solic_cred >= DATE '2025-01-01' AND fecha_solic_cred < DATE '2026-01-01'
),
t AS (
    SELECT nro_cliente, sum(monto_solicitado)::DECIMAL(20,0) AS monto_total, count(*) AS creditos
    FROM c GROUP BY nro_cliente HAVING sum(monto_solicitado) IS NOT NULL
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY monto_total DESC, nro_cliente)::INTEGER AS rango,
           nro_cliente::BIGINT AS nro_cliente, monto_total, creditos::BIGINT AS creditos
    FROM t
) WHERE rango <= 100
