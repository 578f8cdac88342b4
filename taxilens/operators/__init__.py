"""Reusable DataFrame -> DataFrame steps. None of them runs an action except
the size checks that decide whether a side may be broadcast."""
