"""DataFrame-to-DataFrame operators: validation, joins, metrics, rankings,
audits and bounded-memory summaries."""
