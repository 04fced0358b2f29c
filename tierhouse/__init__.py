"""Bronze, silver and gold data jobs for banking, payments, retail and media, on plain PySpark."""

from tierhouse.session import build_session
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import Table

__all__ = ["Lake", "Table", "build_session"]
