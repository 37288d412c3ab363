"""Column expressions that unpivot one row into a fixed number of rows."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

from starcast.schema import ENTITY_ID_COLUMNS


def unpivot_rows(rows: Iterable[dict[str, Any]]) -> Column:
    """Generate one row per mapping of column names to expressions or literals.

    This unpivots in a single pass, whereas a union would scan the input once per mapping.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def unpivot_pair_ids() -> Column:
    """Unpivot a user-business pair into two (side, entity_id) rows, one per entity."""
    return unpivot_rows(
        {"side": side, "entity_id": col(id_col)}
        for side, id_col in ENTITY_ID_COLUMNS.items()
    )
