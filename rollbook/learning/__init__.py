"""Spark ML jobs, with the same calling convention as ``rollbook.jobs``.

Each job first aggregates its input into weighted examples, so that training iterations scan a
table much smaller than the fact table.
"""
