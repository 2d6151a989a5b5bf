"""Report plans built from the operators: the extract, lag distributions,
diagnostics, work lists, audits and scheduled jobs."""
