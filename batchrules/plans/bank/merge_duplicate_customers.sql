-- Credits under the smallest customer number registered for their owner's RUN.
WITH kept AS (
    SELECT nro_cliente, min(nro_cliente) OVER (PARTITION BY numrun) AS kept FROM cliente
)
SELECT c.nro_solic_credito, coalesce(k.kept, c.nro_cliente) AS nro_cliente,
       c.nro_cliente AS nro_cliente_original, c.cod_credito, c.fecha_solic_cred, c.monto_solicitado
FROM (SELECT DISTINCT * FROM credito_cliente) c
LEFT JOIN (SELECT DISTINCT * FROM kept) k ON k.nro_cliente = c.nro_cliente
