-- needs: silver_trips
-- Merging load by load ends where a full rebuild does.
FROM silver_trips
