"""Structured Streaming jobs over landing folders of deliveries and sheet exports."""
