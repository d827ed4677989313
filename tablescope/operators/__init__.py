"""Profiling operators over a keyed, long-form :class:`Dataset`."""
