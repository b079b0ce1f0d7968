"""Plans: the daily job, the full-history batch, SQL models, audits, analytics and merges."""
