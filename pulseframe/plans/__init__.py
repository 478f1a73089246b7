"""Jobs: each reads the input tables from a folder, runs its operators and returns a DataFrame.

Jobs that build a named table publish it (see :mod:`pulseframe.sources.tables`) and return
the stored table.
"""
