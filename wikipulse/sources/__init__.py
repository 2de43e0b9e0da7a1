"""Readers: tables, landed dump files, the fact table, topics, feed captures and logs."""
