"""Line and station catalogs for rider-facing applications."""
