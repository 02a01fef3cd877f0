"""Load, validate and analyse cross-border trade declarations on Apache Spark."""

from portledger.session import build_session
from portledger.sources.star import Frames, Snapshot, Star
from portledger.sources.warehouse import Warehouse

__all__ = ["Frames", "Snapshot", "Star", "Warehouse", "build_session"]
