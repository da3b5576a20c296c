"""Sources and sinks: declared-schema table reads, CSV, versioned tables."""
