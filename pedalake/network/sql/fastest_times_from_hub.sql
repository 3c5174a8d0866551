-- needs: eligible_trips
WITH RECURSIVE rides AS (FROM eligible_trips WHERE start_station_id <> end_station_id),
legs AS (
    SELECT start_station_id, end_station_id, quantile_disc(trip_duration_seconds, 0.5) AS seconds
    FROM rides
    GROUP BY ALL
    HAVING count(*) >= 3
),
best (station_id, total_seconds, leg_count) USING KEY (station_id) AS (
    (SELECT start_station_id, 0::BIGINT, 0 FROM rides GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    (
        SELECT end_station_id, best.total_seconds + seconds AS offered, best.leg_count + 1 AS offered_legs
        FROM best
        JOIN legs ON start_station_id = best.station_id
        LEFT JOIN recurring.best AS known ON known.station_id = end_station_id
        WHERE known.station_id IS NULL OR (offered, offered_legs) < (known.total_seconds, known.leg_count)
        QUALIFY row_number() OVER (PARTITION BY end_station_id ORDER BY offered, offered_legs) = 1
    )
)
FROM best
