"""Composed batch jobs: the uniqueness monitor and the reports built around it."""
