"""Split pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence


def explode_block_pairs(
    df: DataFrame, block: Column, num_partners: Column
) -> DataFrame:
    """Replicate each row to pair its ``block`` with each of the first ``num_partners`` blocks.

    Adds ``block`` and the block pair ``(low, high)``. When ``num_partners`` is the group's block
    count, any two rows from different blocks share exactly one block pair.
    """
    own_block = col("block")
    partner_block = col("partner")
    return (
        df.withColumn("block", block)
        .filter(num_partners > 0)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {
                "low": least(own_block, partner_block),
                "high": greatest(own_block, partner_block),
            }
        )
        .drop("partner")
    )
