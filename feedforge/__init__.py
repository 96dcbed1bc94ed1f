"""feedforge: turn raw JSON market, news and payment feeds into typed, checked Spark tables.

The package is organised by role:

* ``functions``  - column expressions (JSON access, content keys, time parsing).
* ``sources``    - reading and writing raw tables, the landing zone and vendor requests.
* ``operators``  - reusable DataFrame -> DataFrame building blocks (flattening, checks,
  type-2 history, upserts, near-duplicate search, reference chains).
* ``plans``      - the staged models and the jobs that read tables from a data folder.
* ``streaming``  - Structured Streaming jobs over the raw and landing tables.
"""

from feedforge.session import DEFAULT_AS_OF, configure

__all__ = ["DEFAULT_AS_OF", "configure"]
