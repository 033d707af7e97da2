"""Structured Streaming jobs: deliveries received as their files land."""

__all__ = []
