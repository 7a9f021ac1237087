"""Readers for landing files (point and polygon CSV, WKT, GeoJSON, shapefiles, CSV tables)."""
