"""strata: change-data replication, merging, history and audit as Spark DataFrame jobs.

Layers, each a plain DataFrame transformation that runs in batch or inside Structured Streaming:

* bronze: a row-level change feed becomes a live replica per tenant table, or one unified table for many
  tenants (``strata.operators.replicate``);
* silver: business entities maintained through conditional keyed merges and staged joins
  (``strata.operators.merge``, ``strata.operators.enrich``);
* gold: type-2 history of every change with stable surrogate keys (``strata.operators.history``);
* audit: row-count reconciliation between raw and bronze and an audit history (``strata.operators.audit``).
"""

__version__ = "0.1.0"
