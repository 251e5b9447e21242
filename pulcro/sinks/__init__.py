"""Idempotent file and table writers: task retries and reruns overwrite output instead of duplicating it."""
