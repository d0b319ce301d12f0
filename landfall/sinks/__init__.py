"""Writers: CSV / JSON snapshots and catalog table loads."""

from landfall.sinks import tables

__all__ = ["tables"]
