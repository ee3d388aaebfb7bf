"""Readers for landing folders, file archives, web downloads and captured event feeds."""
