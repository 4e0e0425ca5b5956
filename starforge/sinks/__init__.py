"""Writers: versioned catalog tables, partitioned Parquet, CSV exports, JDBC and keyed tables."""
from starforge.sinks.tables import Keyed, TableStore

__all__ = [
    "Keyed",
    "TableStore",
]
