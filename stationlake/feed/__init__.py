"""Validation, decoding and monitoring of weather service responses."""
