SELECT zone_a, zone_b, trips, avg_duration, avg_price FROM route_means
