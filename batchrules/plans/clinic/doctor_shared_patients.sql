-- Pairs of doctors with patients whom both saw at most 30 days apart, and who came first.
WITH visits AS (SELECT DISTINCT pac_run, med_run, fecha_atencion AS dia FROM atencion),
pairs AS (
    SELECT a.med_run AS med_run_a, b.med_run AS med_run_b, a.pac_run,
           bool_or(b.dia > a.dia) AS ab, bool_or(a.dia > b.dia) AS ba
    FROM visits a JOIN visits b ON a.pac_run = b.pac_run AND a.med_run < b.med_run AND abs(a.dia - b.dia) <= 30
    GROUP BY ALL
)
SELECT med_run_a, med_run_b, count(*) AS pacientes, count(*) FILTER (ab) AS a_luego_b, count(*) FILTER (ba) AS b_luego_a
FROM pairs GROUP BY med_run_a, med_run_b
