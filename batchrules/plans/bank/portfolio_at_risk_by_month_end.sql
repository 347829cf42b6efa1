-- Credit balance and arrears at every month-end up to 2025-12-31 (processing date 2026-01-20).
WITH cr AS (SELECT DISTINCT nro_solic_credito, fecha_solic_cred FROM credito_cliente),
q AS (SELECT DISTINCT * FROM cuota_credito_cliente),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(fecha_solic_cred))::TIMESTAMP,
                                           TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE) AS corte
    FROM cr
),
open_credits AS (
    SELECT m.corte, cr.nro_solic_credito, coalesce(sum(q.valor_cuota), 0) AS saldo,
           m.corte - min(q.fecha_venc_cuota) AS mora
    FROM months m
    JOIN cr ON cr.fecha_solic_cred <= m.corte
    JOIN q ON q.nro_solic_credito = cr.nro_solic_credito
          AND (q.fecha_pago_cuota IS NULL OR q.fecha_pago_cuota > m.corte)
    GROUP BY 1, 2
)
SELECT m.corte, count(o.nro_solic_credito)::BIGINT AS creditos,
       coalesce(sum(o.saldo), 0)::DECIMAL(20,0) AS saldo,
       coalesce(sum(o.saldo) FILTER (o.mora > 30), 0)::DECIMAL(20,0) AS saldo_mora_30,
       coalesce(sum(o.saldo) FILTER (o.mora > 90), 0)::DECIMAL(20,0) AS saldo_mora_90
FROM months m LEFT JOIN open_credits o ON o.corte = m.corte
GROUP BY 1
