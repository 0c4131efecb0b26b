"""Table sources and sinks: file directories, versioned outputs, CSV, JDBC and scratch storage."""
