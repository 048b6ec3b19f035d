"""Readers and writers for raw text deliveries, typed tables and text reports."""
