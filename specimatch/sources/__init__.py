"""Sources and sinks: declared schemas, table readers, ingest and report sinks."""
