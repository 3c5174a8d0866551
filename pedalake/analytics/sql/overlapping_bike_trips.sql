-- needs: silver_trips
SELECT
    one.ride_id AS first_ride_id,
    other.ride_id AS second_ride_id,
    bike_id,
    other.started_at AS overlap_start,
    least(one.ended_at, other.ended_at) AS overlap_end
FROM silver_trips AS one JOIN silver_trips AS other USING (bike_id)
WHERE (one.started_at, one.ride_id) < (other.started_at, other.ride_id) AND other.started_at < one.ended_at
