"""Readers with declared schemas for the raw input tables."""
