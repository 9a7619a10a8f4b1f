SELECT * FROM (
    UNPIVOT (
        SELECT count(DISTINCT COLUMNS([
            'origin', 'dest', 'reporting_airline', 'tail_number', 'cancellation_code',
            'origin_city_name', 'dest_city_name', 'remarks'
        ]))
        FROM flights
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
)
