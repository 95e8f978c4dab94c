"""Typed readers and writers for the service's tables and files."""
