datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)
