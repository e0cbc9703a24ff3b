"""Incremental updates to stored tables from numbered batches.

Every table records its last applied batch. Jobs skip batches that are already applied, so they
can be interrupted at any point and rerun whenever new batches arrive.
"""
