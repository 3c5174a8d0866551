-- needs: eligible_trips
SELECT
    year(started_at)::INT AS trip_year, rideable_type, rider_type,
    count(*) AS trip_count,
    sum(km) AS total_km,
    sum(km) / sum(trip_duration_seconds) * 3600 AS speed_kmh,
    count(*) FILTER (km / trip_duration_seconds * 3600 > 40) AS too_fast_count
FROM (
    SELECT
        *,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)
        )) AS km
    FROM eligible_trips
    WHERE start_station_id <> end_station_id
)
GROUP BY 1, 2, 3
