"""Ingestion: extract downloaded archives into landing files and load them into the bronze tables."""
