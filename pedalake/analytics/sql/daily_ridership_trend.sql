-- needs: eligible_trips
WITH days AS (SELECT started_at::DATE AS trip_date, count(*) AS trip_count FROM eligible_trips GROUP BY 1)
SELECT
    today.trip_date,
    today.trip_count,
    sum(past.trip_count) FILTER (today.trip_date - past.trip_date < 7) / 7 AS avg_7_days,
    sum(past.trip_count) FILTER (today.trip_date - past.trip_date < 28) / 28 AS avg_28_days,
    (sum(past.trip_count) FILTER (year(past.trip_date) = year(today.trip_date)))::BIGINT AS year_to_date,
    coalesce(max(past.trip_count) FILTER (today.trip_date - past.trip_date = 364), 0) AS count_year_before,
    today.trip_count / nullif(count_year_before, 0) AS year_ratio
FROM days AS today JOIN days AS past ON past.trip_date BETWEEN today.trip_date - 366 AND today.trip_date
GROUP BY 1, 2
