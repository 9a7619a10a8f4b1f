WITH numbers AS (
    SELECT passenger_id, survived,
           [if(isfinite(x), x, NULL) FOR x IN [pclass, age, sibsp, parch, fare]] AS x
    FROM passengers
), filled AS (
    SELECT passenger_id, survived,
           [coalesce(x[1], avg(x[1]) OVER (), 0), coalesce(x[2], avg(x[2]) OVER (), 0),
            coalesce(x[3], avg(x[3]) OVER (), 0), coalesce(x[4], avg(x[4]) OVER (), 0),
            coalesce(x[5], avg(x[5]) OVER (), 0)] AS inputs
    FROM numbers
)
SELECT passenger_id, survived,
       flatten([[a * b FOR b IN inputs[place + 1:]] FOR a, place IN inputs]) || inputs AS features
FROM filled
