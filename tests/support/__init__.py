"""Test data, pure-Python reference implementations, and assertion helpers."""
