"""Dashboard metrics for node activity, timing and offers."""
