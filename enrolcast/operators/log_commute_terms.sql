-- Constant term and log commute with its square and cube, per commute-lookup row.
WITH c AS (__COMMUTE_LOOKUP__)
SELECT id, commute_time, 1 AS intercept,
       CASE WHEN commute_time > 0 THEN ln(commute_time) END AS log_commute,
       CASE WHEN commute_time > 0 THEN pow(ln(commute_time), 2) END AS log_commute_square,
       CASE WHEN commute_time > 0 THEN pow(ln(commute_time), 3) END AS log_commute_third
FROM c
