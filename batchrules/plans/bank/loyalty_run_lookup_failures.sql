-- RUNs whose single-RUN points lookup for 2025 would find no customer or several.
WITH credits AS (
    SELECT DISTINCT * FROM credito_cliente
    WHERE fecha_solic_cred >= DATE '2025-01-01' AND fecha_solic_cred < DATE '2026-01-01'
),
qualifying AS (
    SELECT c.numrun, count(*) AS matches
    FROM cliente c
    WHERE c.cod_tipo_cliente IN (SELECT cod_tipo_cliente FROM tipo_cliente)
      AND c.nro_cliente IN (SELECT nro_cliente FROM credits)
    GROUP BY c.numrun
),
runs AS (SELECT DISTINCT numrun FROM cliente)
SELECT
    r.numrun::BIGINT AS numrun,
    coalesce(q.matches, 0)::BIGINT AS matches,
    CASE WHEN coalesce(q.matches, 0) = 0 THEN 'none' ELSE 'several' END AS reason
FROM runs r LEFT JOIN qualifying q ON q.numrun = r.numrun
WHERE coalesce(q.matches, 0) <> 1
