"""Reports on revenue, demand, routes and source data quality."""
