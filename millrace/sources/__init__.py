"""Readers and parsers that convert raw pages, responses and files into typed rows."""
