"""Streaming and incremental maintenance of the stage tables."""
