"""Data quality and rule quality checks: quarantines, reconciliations and audits."""
