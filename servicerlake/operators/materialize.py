"""Materialising small intermediates that a plan refers to many times.

Spark re-derives a DataFrame every time a plan refers to it; when a small
intermediate (a summary grid, one snapshot date) feeds many branches, each
branch would scan the large input again.  ``materialize`` writes it once as a
reliable checkpoint under the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster), which also cuts the lineage.  It is used only where the
intermediate is small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from servicerlake.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
