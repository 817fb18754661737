"""Readers for the raw tables and delivered files."""
