"""Readers, encoders and writers: where data enters and leaves the jobs."""
