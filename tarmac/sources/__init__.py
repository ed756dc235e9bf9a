"""Delivery file readers and writers, CSV export and shared storage."""
