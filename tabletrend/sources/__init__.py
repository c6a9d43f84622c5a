"""Readers and writers: input tables, saved pages, the history store and Excel workbooks."""
