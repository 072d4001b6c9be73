"""Composite jobs: feature tables per grain, training sets, the window store and models."""
