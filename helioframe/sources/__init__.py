"""Readers and writers for declared input tables, uploaded sheets, exports and stored results."""
