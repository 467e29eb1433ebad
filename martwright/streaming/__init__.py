"""Continuous loading: order tables as append streams, merged and reported per micro-batch."""

__all__ = []
