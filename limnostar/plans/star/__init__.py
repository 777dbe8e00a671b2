"""Build, extend and publish the star schema of points, campaigns and measurements."""
