"""tillcraft: sales and customer-feedback analytics on Spark.

Raw sales, a campaign-to-product map and customer feedback arrive as CSV
lines, JSON files and pushed payloads.  The package loads them into bronze
tables, cleans and enriches them into silver tables, scores comment
sentiment across languages and aggregates gold tables for dashboards, all
as DataFrame and Structured Streaming jobs.

Subpackages:

* ``sources``    - parsing landed files and payloads, the layer-table store.
* ``functions``  - column expressions: text normalisation, money, sentiment.
* ``operators``  - DataFrame -> DataFrame building blocks: merges, filters,
  deduplication, paging.
* ``plans``      - the jobs that compose operators into silver, gold, loads,
  reports and the full refresh.
* ``streaming``  - continuous ingest of pushed feedback and landed sales files.
"""

__all__ = ["config", "schemas"]
