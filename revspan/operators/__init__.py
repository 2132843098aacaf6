"""Reusable DataFrame operators: de-duplication, range expansion, graph walks, checks."""
