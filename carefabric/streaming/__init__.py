"""Structured Streaming jobs: registry deliveries and bundle requests."""
