"""entwine: a Spark-native change-tracked entity warehouse.

Operational extracts go in: sales, catalogue, staff and party tables. They are loaded,
validated, decoded and re-dated by business time, then turned into effective-dated
entity versions and many-to-one relationship edges that can be read as they are now
or as they stood at any earlier moment.

Layout:

* ``sources``   reading extracts, delimited files, relational tables; writing tables.
* ``functions`` column expressions: hierarchy-id decoding, identifiers, type conformance.
* ``operators`` DataFrame-in, DataFrame-out building blocks: history, backfill,
  constraints, intervals, trees, audits.
* ``plans``     the named jobs, each a function of ``(spark, source_dir)``.
* ``streaming`` full, windowed and streaming loads into an observation store.
"""

__version__ = "0.1.0"
