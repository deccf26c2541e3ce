"""Sources and sinks: topics, dimension tables, text feeds."""
