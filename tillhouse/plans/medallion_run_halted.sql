WITH gate AS (SELECT count(*) = 0 AS passed FROM checked_bronze WHERE len(failed) > 0)
SELECT * EXCLUDE (origin), (SELECT passed FROM gate) AS gate_passed
FROM totals
WHERE origin = (SELECT if(passed, 'bronze', 'extract') FROM gate)
