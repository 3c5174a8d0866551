-- needs: judged_copies
-- Every conformed row once per row test, with whether it fails.
SELECT
    ride_id,
    source_file,
    copy_no = 1 AND len(reasons) = 0 AS in_silver,
    unnest(
        [
            ('not_null', 'ride_id', ride_id IS NULL),
            ('not_null', 'started_at', started_at IS NULL),
            ('not_null', 'ended_at', ended_at IS NULL),
            ('not_null', 'trip_duration_seconds', trip_duration_seconds IS NULL),
            ('accepted_range', 'started_at', started_at NOT BETWEEN '2013-01-01' AND '2026-07-01'),
            ('accepted_range', 'ended_at', ended_at NOT BETWEEN '2013-01-01' AND '2026-07-01'),
            ('accepted_range', 'trip_duration_seconds', trip_duration_seconds NOT BETWEEN 1 AND 999999999),
            ('accepted_values', 'rider_type', rider_type NOT IN ('member', 'casual')),
            ('started_before_ended', 'started_at', NOT started_at < ended_at)
        ]::STRUCT(test_name VARCHAR, column_name VARCHAR, fails BOOLEAN)[],
        recursive := true
    )
FROM judged_copies
