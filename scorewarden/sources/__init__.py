"""Readers for input tables, delivered files and archived evidence, and safe writers for outputs."""
