"""Sources and sinks: source extracts, the versioned table store, CSV staging and JDBC."""
