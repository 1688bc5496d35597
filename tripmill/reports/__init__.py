"""Reports on cleaned trips: revenue, demand, routes and the zone network."""
