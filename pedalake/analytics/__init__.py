"""Reports on stations, routes, ridership and the fleet, derived from the silver table."""
