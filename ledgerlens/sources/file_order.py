"""Assign line numbers to text files without shuffling the lines.

A scan reads files in blocks and preserves the order within each block. A line's number is therefore its
position in its block plus the line counts of the preceding blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import checkpoint

_BLOCK_KEY = ["file", "block"]


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Return the percent-encoded `file` path, 1-based `line_no` and `value` of each line of a text file scan."""
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    # Block boundaries depend on the cluster size at execution time, so checkpoint first to keep them stable.
    lines = checkpoint(
        text_df.selectExpr(
            *metadata_exprs, "monotonically_increasing_id() AS sequence", "value"
        )
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("size"), F.max("sequence").alias("last")
    )
    offset = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - col(
        "last"
    )
    joined_df = join_lookup(
        lines, blocks.select(*_BLOCK_KEY, offset.alias("shift")), _BLOCK_KEY
    )
    return joined_df.selectExpr("file", "sequence + shift AS line_no", "value")
