"""Streaming loads over the market and catalog topics."""
