"""Map shapes. Geometries are opaque strings that are passed through without parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isopleth.functions.columns import column, columns, select_required
from isopleth.operators.cleaning import drop_missing
from isopleth.operators.joins import lookup_join, null_safe_anti_join
from isopleth.operators.ranking import skip_rows


def get_shape_rows(geometries: DataFrame) -> DataFrame:
    """Return the geometry rows, skipping the header row."""
    return skip_rows(
        select_required(geometries, ["seq", "geom", "iso_code"], "geometries"), 1
    )


def get_shape_index(geometries: DataFrame) -> DataFrame:
    """Return the ``seq`` of the first shape for each ``iso_code``, without reading ``geom``."""
    return get_shape_rows(geometries).groupBy("iso_code").agg(F.min("seq").alias("seq"))


def attach_shapes(
    df: DataFrame,
    geometries: DataFrame,
    code_col: str = "iso_code",
    outline: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Join ``df`` to the shape index, or to the subset given as ``outline``, and add ``geom``.

    Maps must show every country, so unmatched shapes are kept and unmatched data rows are dropped.
    Geometries are large, so they are joined last. Set ``grouped`` if ``df`` has only a few rows per
    code; otherwise it is scanned twice so that Spark can split skewed join keys.
    """
    outline = get_shape_index(geometries) if outline is None else outline
    outline = outline.withColumnsRenamed({"iso_code": code_col, "seq": "_shape"})
    if grouped:
        joined_df = lookup_join(outline, df, code_col, grouped=True)
    else:
        codes = drop_missing(df.select(column(code_col)), code_col).distinct()
        unmatched_df = null_safe_anti_join(outline, codes, code_col)
        joined_df = unmatched_df.unionByName(
            lookup_join(df, outline, code_col, how="inner"), True
        )
    shapes = geometries.select(col("seq").alias("_shape"), "geom")
    data_cols = [name for name in joined_df.columns if name not in (code_col, "_shape")]
    return joined_df.join(shapes, "_shape").select(
        *columns(["geom", code_col, *data_cols])
    )
