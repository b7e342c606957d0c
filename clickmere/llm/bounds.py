"""Size checks for the small datasets that operators collect to the driver."""

import pyarrow as pa
from pyspark.sql import DataFrame

from clickmere.errors import ClickmereError

MAX_LANGUAGES = 1_000


class TooManyRowsError(ClickmereError, ValueError):
    """Raised when a table exceeds its row limit."""


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising rather than truncating if over ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"There are more than {max_rows:,} {description}.")
    return table
