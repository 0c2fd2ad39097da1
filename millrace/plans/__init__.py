"""Analyses implemented as DataFrame transformations that do not publish any output."""
