"""Before/after satellite imagery of large sites: site selection, scene search, cropping and change detection."""
