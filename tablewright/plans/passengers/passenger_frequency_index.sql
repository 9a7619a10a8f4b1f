WITH cells AS (
    SELECT * FROM (SELECT passenger_id, survived, sex, ticket, cabin, embarked FROM passengers)
    UNPIVOT INCLUDE NULLS (value FOR name IN (sex, ticket, cabin, embarked))
), dictionary AS (
    SELECT name, value,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1 AS code
    FROM cells WHERE survived IS NOT NULL AND value IS NOT NULL GROUP BY name, value
), coded AS (
    SELECT passenger_id, name, coalesce(max(code) OVER (PARTITION BY name) + 1, 0) AS k,
           coalesce(code, k) AS number, if(k > 0, coalesce(code, 0), NULL) AS imputed
    FROM cells LEFT JOIN dictionary USING (name, value)
)
SELECT passenger_id,
       max(number) FILTER (name = 'sex') AS sex_index,
       max(imputed) FILTER (name = 'sex') AS sex_imputed,
       max(number) FILTER (name = 'ticket') AS ticket_index,
       max(imputed) FILTER (name = 'ticket') AS ticket_imputed,
       max(number) FILTER (name = 'cabin') AS cabin_index,
       max(imputed) FILTER (name = 'cabin') AS cabin_imputed,
       max(number) FILTER (name = 'embarked') AS embarked_index,
       max(imputed) FILTER (name = 'embarked') AS embarked_imputed
FROM coded
GROUP BY passenger_id
