"""Sources and sinks: the landing area, captured responses and chart tables."""
