"""Generic, domain-agnostic DataFrame transformations."""
