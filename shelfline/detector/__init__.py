"""Monitoring for the recognition service: bounding boxes, confidence scores and errors."""
