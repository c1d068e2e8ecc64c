"""Bills of materials (BOMs) and multi-level material planning."""
