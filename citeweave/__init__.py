"""citeweave: PySpark jobs that ingest, link and enrich scholarly-graph data.

Jobs live in ``citeweave.plans`` (one function of ``(spark, tables_folder)``
per job), reusable table operators in ``citeweave.operators``, Column
functions in ``citeweave.functions``, readers and writers in
``citeweave.sources`` and streaming jobs in ``citeweave.streaming``.
"""

__version__ = "0.1.0"
