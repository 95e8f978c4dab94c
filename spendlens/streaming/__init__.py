"""Incremental jobs over file streams, restartable from their checkpoints."""
