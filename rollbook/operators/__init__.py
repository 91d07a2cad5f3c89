"""Generic DataFrame operators with no school or attendance domain logic."""
