"""Incremental maintenance of the bars, indicator and weekly tables from a landing feed."""
