"""Census blocks and block-group outlines: population, centroids, audits and facility spatial joins."""
