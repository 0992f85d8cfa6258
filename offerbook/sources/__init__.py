"""Data sources and sinks: ledgers, tables, databases and report files."""
