"""Writing the history, staging, audit, quality and quarantine tables."""
