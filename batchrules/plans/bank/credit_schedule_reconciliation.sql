-- Each credit's instalment schedule against the credit.
WITH c AS (SELECT DISTINCT * FROM credito_cliente),
q AS (
    SELECT nro_solic_credito, count(*) AS cuotas, max(nro_cuota) AS ultima,
           sum(valor_cuota) AS valor_total, sum(monto_pagado) AS pagado_total
    FROM (SELECT DISTINCT * FROM cuota_credito_cliente) GROUP BY nro_solic_credito
)
SELECT c.nro_solic_credito::BIGINT AS nro_solic_credito, c.monto_solicitado,
       coalesce(q.cuotas, 0)::BIGINT AS cuotas, q.ultima::INTEGER AS ultima_cuota,
       (q.ultima <> q.cuotas) AS con_huecos,
       q.valor_total::DECIMAL(20,0) AS valor_total, q.pagado_total::DECIMAL(20,0) AS pagado_total
FROM c LEFT JOIN q ON q.nro_solic_credito = c.nro_solic_credito
