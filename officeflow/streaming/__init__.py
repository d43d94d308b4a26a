"""Structured Streaming jobs: conversions, histories, rates, intake and autosave.

Every job reads its table folder as a file stream, keeps its progress in a
checkpoint location and writes through ``foreachBatch`` into tables of its
output folder.  Writes are idempotent per batch (already applied keys are
skipped, versioned state is rewritten), so a batch replayed after a failure or
a restart adds nothing twice.
"""
