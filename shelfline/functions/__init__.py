"""Text, timestamp, bounding box and geospatial column expressions using only Spark built-ins."""
