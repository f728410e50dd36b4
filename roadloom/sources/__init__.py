"""Readers and writers: map extracts, change files, mappings, GeoJSON and published tables."""
