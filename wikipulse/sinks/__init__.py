"""Writers: the fact table, per-micro-batch writers and topic sinks."""
