"""Renovation-priority analytics for dwelling energy certificates, on Spark.

The package turns a raw, all-text certificate extract into a typed clean table,
scores every F or G dwelling for renovation and derives the dashboard's KPIs and
breakdowns.  Everything is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  -- column expressions: lenient parsing, scoring, text folding.
* ``operators``  -- ``DataFrame -> DataFrame`` steps: scope, deduplication,
  typing, contract checks, scoring, reports, rankings, sketches, graphs.
* ``sources``    -- readers and writers: project tables, text lot files,
  the clean table and its quarantine.
* ``plans``      -- whole jobs that read a source folder and return a result.
* ``streaming``  -- Structured Streaming jobs over the certificate events and
  the lot-file landing folder.
"""

from passoire.schema import Assumptions

__all__ = ["Assumptions"]
