"""Shared utilities for corpus operators: array and text helpers, block shuffles, joins and connected components."""
