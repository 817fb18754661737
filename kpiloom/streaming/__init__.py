"""Incremental and streaming maintenance of the landing, latest-version and fact tables."""
