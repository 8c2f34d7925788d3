"""Streaming jobs that keep tables and alerts up to date without dropping late-arriving rows."""
