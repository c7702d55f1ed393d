"""Readers, catalog resolution, conforming of source extracts and versioned publishing."""
