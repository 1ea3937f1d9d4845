"""riskgrid: Spark jobs for contextual safety-risk analytics.

The package turns report page text and map extracts into typed tables,
measures infrastructure around city centres with distributed spatial joins,
expands places, times and offence categories into a scenario grid labelled by
an additive scorecard, and evaluates, tunes and serves classifiers on it.

Layout:

- ``sources``: declared schemas and readers/writers for the input tables.
- ``functions``: reusable ``Column`` expressions (rounding, bands, geometry).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs that read the tables under a folder and return
  a result ``DataFrame``.
- ``streaming``: the request scorer as a Structured Streaming query.

Labels are rule-based indicators for awareness, not predictions of events;
model probabilities are model confidence, not event probability.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
