"""Reusable DataFrame operators that Spark lacks: spatial joins, graph components, exact order statistics, rasters."""
