"""Column builders: JSON access, durations, dates, names and audit columns."""
