"""DataFrame -> DataFrame operators: bars, membership, indicators, labels, screens, metrics."""
