-- needs: silver_trips
FROM silver_trips WHERE NOT is_over24hour_trip
