SELECT passenger_id,
       if(COLUMNS('^(name|sex|ticket|cabin|embarked)$') IS NULL, NULL,
          dense_rank() OVER (ORDER BY COLUMNS('^(name|sex|ticket|cabin|embarked)$') NULLS LAST) - 1)
           AS '\0_encoded'
FROM passengers
