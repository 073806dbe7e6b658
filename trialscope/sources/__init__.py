"""Readers and writers of the registry tables and exported files."""
