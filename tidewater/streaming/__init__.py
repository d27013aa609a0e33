"""Structured Streaming versions of the reports.

Sources are folders of files read in arrival order; results are kept in
tables (see ``snapshots``) updated once per micro-batch.  Every job
keeps its offsets and state in a checkpoint folder, so a stopped job restarts
where it left off, and every batch write is keyed by its batch id, so a
replayed batch adds nothing twice.
"""
