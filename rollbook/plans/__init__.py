"""Attendance logic as DataFrame transformations, with no table I/O."""
