"""Storage layer: shared scratch space, partitioned outputs and tables that support upserts."""
