"""Source tables: declared schemas, reading, validation and lasting sinks."""
