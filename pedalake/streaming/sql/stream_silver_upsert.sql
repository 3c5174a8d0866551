-- needs: silver_trips
-- The stream ends where a full rebuild does.
FROM silver_trips
