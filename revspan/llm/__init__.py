"""Operators for preparing training text at scale.

Each module holds one operator with its own general interface and, at its
end, the ready-made query that applies it to a folder of tables.
"""
