"""Sources and sinks: raw feeds, CSV deliveries, database tables and star tables."""
