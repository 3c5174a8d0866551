-- needs: conform_legacy_trips, conform_current_trips
FROM conform_legacy_trips UNION ALL FROM conform_current_trips
