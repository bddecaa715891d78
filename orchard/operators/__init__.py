"""DataFrame-to-DataFrame operators: preparation, encoding, versioned snapshots,
profiling, evaluation, promotion, splitting and the forest model."""
