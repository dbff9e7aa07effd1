"""tableharvest: harvest and audit published statistical workbooks with Spark.

The package is a set of DataFrame functions:

- ``sources``: typed readers of the crawl, response, log, file and registry
  tables, the binary file-tree scanner and the writers (file tree, download
  log, registry, working tables).
- ``functions``: column-level building blocks (URLs, payload signatures,
  titles, ordering helpers) and the two small per-row parsers (HTML pages,
  workbook ZIP metadata) that run inside Arrow-batched UDFs.
- ``operators``: the relational steps of a harvest (pages, catalog, links,
  payloads, registry, download logs, fetch statistics, corpus audits).
- ``plans``: whole jobs (discover, resolve, ingest, harvest, replay) and the
  named reports, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
