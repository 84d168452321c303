"""Table-level content checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LANES = 4
_LANE_DIGITS = 15


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and a 64-character hex ``fingerprint`` of its content.

    Row hashes are summed, so the result is independent of row order and file layout, and no input rows
    are shuffled. Unlike XOR, a sum also detects a row that is added twice.
    """
    columns = (df[f"`{name}`"] for name in sorted(df.columns))
    row_hashes_df = df.select(
        F.sha2(F.to_json(F.struct(*columns), _EXACT_JSON), 256).alias("digest")
    )
    lane_sums = ", ".join(
        f"string(sum(cast(conv(substring(digest, {lane * _LANE_DIGITS + 1}, {_LANE_DIGITS}),"
        " 16, 10) AS decimal(28, 0))))"
        for lane in range(_LANES)
    )
    return row_hashes_df.selectExpr(
        "count(*) AS row_count",
        f"sha2(concat_ws(':', string(count(*)), {lane_sums}), 256) AS fingerprint",
    )
