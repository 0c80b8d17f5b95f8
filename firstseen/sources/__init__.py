"""Readers for topic records, archived exports, consumer-group commits and settings."""
