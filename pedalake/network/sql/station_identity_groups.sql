-- needs: station_dimension
WITH RECURSIVE stations AS (
    SELECT *, nullif(lower(regexp_replace(station_name, '[^A-Za-z0-9]', '', 'g')), '') AS cleaned FROM station_dimension
),
links AS (
    SELECT one.station_id AS here, other.station_id AS there
    FROM stations AS one JOIN stations AS other ON other.lat BETWEEN one.lat - 0.003 AND one.lat + 0.003
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(other.lat - one.lat) / 2), 2)
        + cos(radians(one.lat)) * cos(radians(other.lat)) * pow(sin(radians(other.lng - one.lng) / 2), 2)
    )) <= if(one.cleaned = other.cleaned, 300, 15)
),
reach (station_id, member) AS (
    FROM links UNION SELECT station_id, there FROM reach JOIN links ON member = here
)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY station_id
