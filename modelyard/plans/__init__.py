"""Query plan helpers: truncating lineage, repartitioning small scans and collecting bounded results."""
