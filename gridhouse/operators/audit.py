"""Layer audit columns stamped with one ``as_of`` per run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions import ntz_literal
from gridhouse.settings import SILVER_VERSION


def with_silver_audit(df: DataFrame, as_of: datetime, versioned: bool = False) -> DataFrame:
    cols = {
        "_silver_promotion_timestamp": ntz_literal(as_of),
        "_silver_layer": F.lit("silver"),
    }
    if versioned:
        cols["_silver_version"] = F.lit(SILVER_VERSION)
    return df.withColumns(cols)
