"""Generic distributed operators with no video- or country-specific logic."""
