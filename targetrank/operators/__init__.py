"""Core analysis logic, implemented as DataFrame transformations."""
