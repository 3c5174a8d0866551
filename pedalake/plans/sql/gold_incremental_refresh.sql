-- needs: gold_popular_routes
-- Refreshing ends where a full rebuild does.
FROM gold_popular_routes
