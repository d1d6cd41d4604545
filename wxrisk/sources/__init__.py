"""Readers, the catalog reader, the fetch connector and the store sinks."""
