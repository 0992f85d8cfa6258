"""Batch jobs. Each one can be interrupted at any point and safely rerun."""
