"""Post-training model lifecycle: checkpoints, model registry, promotion and lineage."""
