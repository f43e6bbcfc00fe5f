"""Readers and writers for CSV files, landing folders and archives of past deliveries."""
