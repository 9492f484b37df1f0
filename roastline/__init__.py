"""Distributed analytics for a coffee-shop chain's order, customer and campaign data.

The library turns the raw till, loyalty, settlement and ad-campaign feeds into a
tested star schema and computes customer and campaign analytics on it, all as lazy
Spark DataFrame plans:

* ``sources``    - declared schemas, raw readers, CSV ingest/export, mart publishing
* ``functions``  - column helpers: date parsing, seeded hashing, statistics
* ``operators``  - DataFrame -> DataFrame building blocks (staging, cleaning, marts,
  ranking, customer analytics, promotion tests, behavioural queries, data checks,
  fault injection)
* ``plans``      - whole jobs over a folder of raw tables, one function per job
* ``streaming``  - continuous and incremental loads of the same marts
"""

__version__ = "0.1.0"
