"""Online retail order pipelines: auditing, cleaning, reporting, incremental loads and inventory planning."""
