"""Readers for the three raw forms of trip data: zip archives, landed CSV files and untyped tables."""
