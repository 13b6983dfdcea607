"""Streaming jobs over monthly sales publications."""
