"""Data sources and sinks: files, the store, the signing service and SQL databases."""
