"""DataFrame -> DataFrame operators: reports, history, audits, changes, lifecycle."""
