"""Readers of captured data with explicit schemas."""
