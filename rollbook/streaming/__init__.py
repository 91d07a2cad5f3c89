"""Structured Streaming jobs with the same interface as the batch jobs in ``rollbook.jobs``.

Each job reads one input as a file stream and incrementally updates tables under ``target``. It
processes all available data and returns its result table; a later call with the same target resumes
from the checkpoint. Set ``Settings.trigger_interval`` to keep the job running.

Late rows are never dropped, so results are independent of arrival order and micro-batch
boundaries. Writes are idempotent: each table records its last committed batch, so a batch replayed
after a failure is not applied twice.
"""
