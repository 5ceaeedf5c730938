"""Compositions of the operators: layer builds, refreshes and the runnable jobs."""
