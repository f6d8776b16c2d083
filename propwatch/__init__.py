"""propwatch: keep a table of property listings up to date and analyse it, on Spark.

The library turns landed search-result pages and detail API responses into a
wide property table:

    result pages -> (id, price) -> fingerprint -> new or re-priced listings
      -> detail requests -> accepted bodies -> stamped documents -> raw zone
      -> staging -> flattened rows -> upsert into the property table

Every step is a ``DataFrame -> DataFrame`` function in :mod:`propwatch.operators`;
:mod:`propwatch.plans` wires them into jobs that read tables by path and write
their results; :mod:`propwatch.streaming` runs the incremental variants.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
