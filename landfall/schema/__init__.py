"""Schema inference, persistence and enforcement for schemaless files."""
