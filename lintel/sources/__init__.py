"""Table and directory readers, and output writers that are safe to rerun."""
