"""Readers and writers of invoice logs and report exports."""
