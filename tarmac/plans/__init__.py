"""Composite jobs: preparation, quality checks, training and scoring."""
