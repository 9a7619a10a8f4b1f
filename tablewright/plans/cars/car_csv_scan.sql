SELECT * EXCLUDE format FROM {{ cars/typed_records }} WHERE format = 'csv'
