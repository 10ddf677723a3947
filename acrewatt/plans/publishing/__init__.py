"""Exports for the public website: map features, rankings, the limitations report and images."""
