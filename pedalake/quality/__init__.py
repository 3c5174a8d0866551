"""Declarative data tests for the models, and audits that profile the raw data and explain dropped records."""
