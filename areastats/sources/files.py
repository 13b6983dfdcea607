"""File sources and sinks: CSV, GeoJSON, HexJSON, zipped CSV shards and saved
feature-service responses.

Readers take explicit schemas and choose columns by header name, never by
position, unless the format is positional.  Writers sort bounded reports and
keep one output per partition value.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.operators.geometry import feature_json
from areastats.sources.schemas import GEOMETRY, MULTIPOLYGON, POLYGON

# ------------------------------------------------------------------ CSV


def read_csv(spark: SparkSession, path: str, schema: T.StructType, with_order: bool = False) -> DataFrame:
    """CSV with a header: UTF-8, quoted fields (commas, quotes, line breaks), CRLF or LF.

    The header must name the schema's columns (checked, not assumed).  With
    ``with_order`` a column ``_input_order`` (file, block, position) tells which
    row came later in the input.
    """
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )
    if with_order:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        df = df.select(*schema.fieldNames(), order.alias("_input_order"))
    return df


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Positional CSV without a header; columns are named by the schema in file order."""
    return spark.read.option("header", False).option("quote", '"').option("escape", '"').schema(schema).csv(path)


def read_csv_shards(spark: SparkSession, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Read every file matching ``pattern`` (header rows) and keep ``columns`` by header name.

    Spark applies one header to all files of a read, so files are read together
    only if their headers agree.  Every column is read as text.  A pattern that
    matches no file is an error.
    """
    lines = spark.read.text(pattern).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():  # one row per file
        files.setdefault(row["header"], []).append(row["file"])
    shards = []
    for paths in files.values():
        df = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(sorted(paths))
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns {missing} not in the header of {paths[0]}")
        shards.append(df.select(*columns))
    return reduce(DataFrame.unionByName, shards)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    partition_by: str | None = None,
    single_file: bool = True,
) -> None:
    """Sorted CSV with a header; one file per ``partition_by`` value, or one file in all.

    For report-sized tables (one row per area).  Rows of a partition value are
    brought to one task and sorted there, partition column first: the
    partitioned writer needs that order and would otherwise sort again by the
    partition column alone, losing the report order.
    """
    if partition_by is not None:
        writer_df = df.repartition(partition_by).sortWithinPartitions(partition_by, *order_by)
        writer = writer_df.write.partitionBy(partition_by)
    elif single_file:
        writer = df.repartition(1).sortWithinPartitions(*order_by).write
    else:
        writer = df.orderBy(*order_by).write
    writer.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').csv(path)


# ------------------------------------------------------------------ GeoJSON

_RAW_GEOMETRY = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)


def _feature_schema(properties: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("properties", properties),
            T.StructField("geometry", _RAW_GEOMETRY),
        ]
    )


def parse_geometry(raw: Column) -> Column:
    """Geometry struct from a GeoJSON geometry whose coordinates are still JSON text.

    A Polygon has one nesting level less than a MultiPolygon; it is read at its
    own depth and stored as a one-part MultiPolygon, ``type`` kept.
    """
    gtype, coords = raw.getField("type"), raw.getField("coordinates")
    as_polygon = F.array(F.from_json(coords, POLYGON))
    as_multi = F.from_json(coords, MULTIPOLYGON)
    parsed = F.when(gtype == "Polygon", as_polygon).when(gtype == "MultiPolygon", as_multi)
    return F.when(raw.isNotNull(), F.struct(gtype.alias("type"), parsed.alias("coordinates"))).cast(GEOMETRY)


def read_geojson(spark: SparkSession, path: str, properties: T.StructType, line_delimited: bool = False) -> DataFrame:
    """Features as rows: the given properties as columns plus ``geometry``.

    ``line_delimited`` reads one feature per line (splittable, the form for big
    layers); otherwise each file is a FeatureCollection document, read whole.
    """
    feature = _feature_schema(properties)
    if line_delimited:
        rows = spark.read.schema(feature).json(path)
    else:
        doc = T.StructType([T.StructField("features", T.ArrayType(feature))])
        rows = spark.read.schema(doc).option("multiLine", True).json(path).select(F.explode("features").alias("f"))
        rows = rows.select("f.*")
    return rows.select("properties.*", parse_geometry(F.col("geometry")).alias("geometry"))


def write_geojson_features(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Write one compact GeoJSON Feature per line (text files, one per task)."""
    df.select(feature_json(df, geometry).alias("value")).write.mode("overwrite").text(path)


def write_feature_collections(df: DataFrame, path: str, key: str, layer: str | None = None) -> None:
    """Write one FeatureCollection document per layer (or one in all), features ordered by ``key``.

    A document is one value, so a layer's features meet in one task; use it for
    map layers (one feature per area) and line-delimited features for the rest.
    """
    props = df.drop(layer) if layer else df
    feats = df.select(
        *([F.col(layer)] if layer else []),
        F.struct(F.col(key).alias("k"), feature_json(props).alias("f")).alias("_kf"),
    )
    grouping = [layer] if layer else []
    docs = feats.groupBy(*grouping).agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.concat_ws(",", F.transform(F.array_sort(F.collect_list("_kf")), lambda x: x["f"])),
            F.lit("]}"),
        ).alias("value")
    )
    if layer:
        docs.repartition(layer).write.mode("overwrite").partitionBy(layer).text(path)
    else:
        docs.repartition(1).write.mode("overwrite").text(path)


# ------------------------------------------------------------------ HexJSON

_HEX_CELL = T.StructType(
    [
        T.StructField("n", T.StringType()),
        T.StructField("q", T.IntegerType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("colour", T.StringType()),
    ]
)
_HEXJSON = T.StructType(
    [T.StructField("layout", T.StringType()), T.StructField("hexes", T.MapType(T.StringType(), _HEX_CELL))]
)


def read_hexjson(spark: SparkSession, path: str) -> DataFrame:
    """A hex layout document (``hexes``: code -> cell) as one row per cell."""
    doc = spark.read.schema(_HEXJSON).option("multiLine", True).json(path)
    return doc.select("layout", F.explode("hexes").alias("gss", "cell")).select(
        "layout", "gss", "cell.n", "cell.q", "cell.r", "cell.region", "cell.colour"
    )


# ------------------------------------------------------------------ feature-service responses


def read_feature_attributes(spark: SparkSession, path: str, attributes: T.StructType) -> DataFrame:
    """Saved feature-service responses: the ``attributes`` of every ``features`` entry as rows."""
    schema = T.StructType(
        [T.StructField("features", T.ArrayType(T.StructType([T.StructField("attributes", attributes)])))]
    )
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode("features").alias("f")).select("f.attributes.*")


# ------------------------------------------------------------------ zipped CSV shards


def read_zipped_csv(spark: SparkSession, pattern: str, member_prefix: str, columns: Sequence[str]) -> DataFrame:
    """CSV members under ``member_prefix`` inside zip archives, ``columns`` chosen by header name.

    Empty fields are read as NULL, as Spark's own CSV reader does.

    Two steps, so neither a large archive nor one with many members is one
    task's work: the task that opens an archive only decompresses it, emitting
    each wanted member's bytes as one row; those rows are spread over all
    tasks, which parse their members with Arrow's CSV reader.  A single member
    is parsed by one task (a CSV cannot be cut safely at line breaks when
    quoted fields may hold them).  All values are read as text.
    """
    import pyarrow as pa
    import pyarrow.csv as pacsv

    wanted = list(columns)
    out_schema = T.StructType([T.StructField(c, T.StringType()) for c in wanted])
    arrow_schema = pa.schema([(c, pa.string()) for c in wanted])
    member_schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
         T.StructField("data", T.BinaryType())]
    )
    archives = spark.read.format("binaryFile").load(pattern).select("path", "content")
    parallelism = max(1, spark.sparkContext.defaultParallelism)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, blob in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                    for name in sorted(archive.namelist()):
                        if name.startswith(member_prefix) and name.lower().endswith(".csv"):
                            yield pa.RecordBatch.from_pydict(
                                {"archive": [path], "member": [name], "data": [archive.read(name)]}
                            )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("data").to_pylist():
                table = pacsv.read_csv(
                    io.BytesIO(blob),
                    parse_options=pacsv.ParseOptions(newlines_in_values=True),
                    convert_options=pacsv.ConvertOptions(
                        column_types={c: pa.string() for c in wanted},
                        include_columns=wanted,
                        strings_can_be_null=True,
                        null_values=[""],  # texts such as NA are values
                    ),
                )
                yield from table.select(wanted).cast(arrow_schema).to_batches()

    members = archives.repartition(parallelism).mapInArrow(unpack, member_schema)
    return members.repartition(parallelism, "archive", "member").mapInArrow(parse, out_schema)
