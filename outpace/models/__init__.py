"""MLlib estimators for weekly outperformance: members, calibration, ensemble, search."""
