"""Sources: the landing-zone tables, header validation, run-date checks and CSV loading."""
