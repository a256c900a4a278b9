"""Traffic flow metrics by airport, route and aircraft, computed from flights cleaned by ``operators.cleaning``."""
