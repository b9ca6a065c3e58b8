"""snapledger: a Spark-native catalogue of versioned table snapshots.

A data lake holds full copies ("snapshots") of tables, named
``<prefix>_<year>_v<token>`` inside a schema named after a two-letter state.
snapledger discovers those snapshots from the lake's file listing, compares
every snapshot with its predecessor (schema and rows), labels it, and keeps a
registry of data sources and their registered snapshots ("views").  It also
describes tables as JSON Schema documents, checks registry constraints and
validates GeoJSON geometry columns.

Everything is expressed with the DataFrame API so that Catalyst plans the work
and it scales with the cluster:

- ``snapledger.sources``    reading lake tables, the listing and the registry
- ``snapledger.operators``  DataFrame-in, DataFrame-out building blocks
- ``snapledger.functions``  column expressions (JSON types, GeoJSON rules, tokens)
- ``snapledger.plans``      whole jobs composed from the operators
- ``snapledger.streaming``  the same jobs run incrementally as files land
"""

from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile

__all__ = ["IDENTIFICATION", "METADATA", "SnapshotProfile"]
