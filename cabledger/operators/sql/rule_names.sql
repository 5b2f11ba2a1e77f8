[
    'negative_or_zero_fare',
    'zero_distance',
    'zero_passenger_count',
    'dropoff_before_pickup',
    'outlier_long_trips',
    'outlier_high_cost_per_mile'
]
