"""Run several iterations of an algorithm as one Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltreel.operators.sizing import partitions_for
from voltreel.session import with_settings
from voltreel.storage.scratch import materialize


def materialize_iterations(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Materialize chained iterations that each join ``facts`` to the previous result.

    Adaptive query execution (AQE) would replan the whole chain after every stage for no benefit:
    no shuffle is larger than ``facts``, and hot keys are already salted. AQE is therefore disabled
    and the chain is planned once, with the shuffle partition count sized for ``facts``.
    """
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": partitions_for(facts),
        "spark.sql.codegen.useIdInClassName": False,
    }
    return materialize(with_settings(df, settings), session=df.sparkSession)
