-- One row per flight and delay measure, NULL delays included.
SELECT 'dep_delay' AS measure, dep_delay AS value, * FROM flights
UNION ALL
SELECT 'arr_delay', arr_delay, * FROM flights
