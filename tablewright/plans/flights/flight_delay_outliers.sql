WITH delays AS {{ flights/delays }}, fences AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM delays GROUP BY measure
)
SELECT measure, flight_date, reporting_airline, flight_number, origin, dest, value,
       if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM delays JOIN fences USING (measure)
WHERE value < low OR value > high
