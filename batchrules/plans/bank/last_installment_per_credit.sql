-- Each credit's highest-numbered instalment and its number of instalments.
WITH q AS (SELECT DISTINCT * FROM cuota_credito_cliente)
SELECT q.nro_solic_credito::BIGINT AS nro_solic_credito, q.nro_cuota::INTEGER AS nro_cuota,
       q.fecha_venc_cuota, q.valor_cuota, q.fecha_pago_cuota, q.monto_pagado,
       n.cuotas::BIGINT AS cuotas
FROM q
JOIN (SELECT nro_solic_credito, max(nro_cuota) AS last, count(*) AS cuotas FROM q GROUP BY 1) n
  ON n.nro_solic_credito = q.nro_solic_credito AND n.last = q.nro_cuota
