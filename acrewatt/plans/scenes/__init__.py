"""Site-independent ingestion, validation and compositing of the satellite catalog and its rasters."""
