"""Load, reconcile, validate and analyse food composition data on Spark."""

from nutriweave.session import build_session
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import ColumnSpec, ForeignKey, TableSpec

__all__ = ["ColumnSpec", "ForeignKey", "TableSpec", "Warehouse", "build_session"]
