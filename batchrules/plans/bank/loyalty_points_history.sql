-- Loyalty points rule applied to every calendar year of credit requests.
WITH credits AS (SELECT DISTINCT * FROM credito_cliente),
totals AS (
    SELECT nro_cliente, year(fecha_solic_cred) AS anio, sum(monto_solicitado) AS total
    FROM credits GROUP BY nro_cliente, year(fecha_solic_cred)
)
SELECT
    c.nro_cliente::BIGINT AS nro_cliente,
    t.anio::INTEGER AS anio,
    tc.nombre_tipo_cliente AS tipo_cliente,
    t.total::DECIMAL(20,0) AS monto_solic_creditos,
    ((t.total::HUGEINT // 100000) * CASE
        WHEN tc.nombre_tipo_cliente = 'Trabajadores independientes' THEN
            CASE WHEN t.total < 1000000 THEN 1300
                 WHEN t.total <= 3000000 THEN 1500
                 ELSE 1750 END
        ELSE 1200 END)::BIGINT AS monto_pesos_todosuma
FROM cliente c
JOIN tipo_cliente tc ON tc.cod_tipo_cliente = c.cod_tipo_cliente
JOIN totals t ON t.nro_cliente = c.nro_cliente
