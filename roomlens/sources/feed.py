"""Readers for the raw feed files and writers for the tables the jobs produce.

The listing feed and the outline file come with declared schemas; nothing is
inferred.  Delimited text that can hold newlines inside quoted values is read
with ``multiLine`` (such a file is read by one task per file, so large feeds
should arrive as many files or be converted to Parquet once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.session import materialize

LISTING_FIELDS = [
    ("id", T.LongType()), ("listing_url", T.StringType()), ("scrape_id", T.LongType()),
    ("last_scraped", T.DateType()), ("ingested_at", T.TimestampType()), ("name", T.StringType()),
    ("summary", T.StringType()), ("space", T.StringType()), ("description", T.StringType()),
    ("experiences_offered", T.StringType()), ("neighborhood_overview", T.StringType()),
    ("notes", T.StringType()), ("transit", T.StringType()), ("picture_url", T.StringType()),
    ("host_id", T.LongType()), ("host_url", T.StringType()), ("host_name", T.StringType()),
    ("host_since", T.DateType()), ("host_location", T.StringType()), ("host_about", T.StringType()),
    ("host_response_time", T.StringType()), ("host_response_rate", T.StringType()),
    ("host_acceptance_rate", T.StringType()), ("host_is_superhost", T.StringType()),
    ("host_neighbourhood", T.StringType()), ("host_listings_count", T.LongType()),
    ("host_total_listings_count", T.LongType()), ("host_verifications", T.StringType()),
    ("host_has_profile_pic", T.StringType()), ("host_identity_verified", T.StringType()),
    ("street", T.StringType()), ("neighbourhood", T.StringType()), ("neighbourhood_cleansed", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("zipcode", T.StringType()), ("market", T.StringType()),
    ("country_code", T.StringType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("is_location_exact", T.StringType()), ("property_type", T.StringType()), ("room_type", T.StringType()),
    ("accommodates", T.LongType()), ("bathrooms", T.DoubleType()), ("bedrooms", T.LongType()),
    ("beds", T.LongType()), ("bed_type", T.StringType()), ("amenities", T.StringType()),
    ("square_feet", T.LongType()), ("price", T.StringType()), ("weekly_price", T.StringType()),
    ("monthly_price", T.StringType()), ("security_deposit", T.StringType()), ("cleaning_fee", T.StringType()),
    ("guests_included", T.LongType()), ("extra_people", T.StringType()), ("minimum_nights", T.LongType()),
    ("maximum_nights", T.LongType()), ("availability_365", T.LongType()), ("number_of_reviews", T.LongType()),
    ("first_review", T.DateType()), ("last_review", T.DateType()), ("review_scores_rating", T.LongType()),
    ("review_scores_accuracy", T.LongType()), ("review_scores_cleanliness", T.LongType()),
    ("review_scores_checkin", T.LongType()), ("review_scores_communication", T.LongType()),
    ("review_scores_location", T.LongType()), ("review_scores_value", T.LongType()),
    ("instant_bookable", T.StringType()), ("cancellation_policy", T.StringType()),
    ("calculated_host_listings_count", T.LongType()), ("reviews_per_month", T.DoubleType()),
]

# The raw listing feed as delivered: money, flags and rates stay text.
LISTINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# The outline vertex file: ten columns in this order.
AREA_VERTICES_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("number_of_records", T.LongType(), True),
        T.StructField("pri_neigh", T.StringType(), True),
        T.StructField("point_id", T.LongType(), True),
        T.StructField("polygon_id", T.LongType(), True),
        T.StructField("sec_neigh", T.StringType(), True),
        T.StructField("shape_area", T.DoubleType(), True),
        T.StructField("shape_len", T.DoubleType(), True),
        T.StructField("sub_polygon_id", T.LongType(), True),
    ]
)


def read_listing_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads the listing feed with its declared schema.

    ``fmt='csv'`` reads headed, comma-separated UTF-8 text whose quoted values may
    hold newlines and doubled quotes; every value is read as text and then cast, so
    an unparsable number becomes null instead of failing the read.
    """
    if fmt == "parquet":
        return spark.read.schema(LISTINGS_SCHEMA).parquet(path)
    if fmt != "csv":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in LISTINGS_SCHEMA.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        # an unquoted empty field is null, a quoted one ("") is the empty string
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in LISTINGS_SCHEMA.fields
        ]
    )


def read_area_vertex_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads tab-separated UTF-16LE outline text (byte-order mark, CRLF, header) with the declared schema."""
    return (
        spark.read.schema(AREA_VERTICES_SCHEMA)
        .option("header", True)
        .option("sep", "\t")
        .option("encoding", "UTF-16LE")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def vertex_table(raw: DataFrame) -> DataFrame:
    """Vertex rows with coordinates renamed so they never clash with listing coordinates."""
    return raw.withColumnsRenamed({"latitude": "vertex_lat", "longitude": "vertex_lon"})


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes Parquet, replacing any earlier attempt at the same path (a rerun never duplicates rows)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes headed CSV, in one folder per value of the ``partition_by`` columns: text holding separators, quotes or newlines is quoted, an empty
    string is written as "" and null as an empty field, edge blanks are kept and
    timestamps keep microseconds and their offset."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    (
        writer.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_row_index(df: DataFrame, order_by: str, partitions: int | None = None) -> DataFrame:
    """Adds ``row_index``: 0 for the smallest ``order_by`` value, contiguous across partitions.

    Rows are range-partitioned and sorted; each row's position inside its
    partition comes from ``monotonically_increasing_id`` and the per-partition
    offsets from a cumulative sum over one row per partition.  The positions are
    written once to the shared work folder, so both passes see the same values.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = materialize(
        df.repartitionByRange(n, F.col(order_by))
        .sortWithinPartitions(order_by)
        .withColumn("_pos", F.monotonically_increasing_id()),
        "row_index",
    )
    part = F.shiftright(F.col("_pos"), 33)
    with_part = ordered.withColumn("_part", part).withColumn("_in_part", F.col("_pos") - F.shiftleft(part, 33))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    indexed = with_part.join(F.broadcast(offsets), "_part")
    return indexed.select(
        (F.col("_offset") + F.col("_in_part")).cast("bigint").alias("row_index"), *df.columns
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads an intermediate headed CSV with inferred types (for exploration, not for jobs)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


# Characters 0x80-0x9F where Windows-1252 differs from ISO-8859-1, in code order
# (unassigned positions map to themselves).
CP1252_HIGH = "€\x81‚ƒ„…†‡ˆ‰Š‹Œ\x8dŽ\x8f\x90‘’“”•–—˜™š›œ\x9džŸ"


def read_encoded(spark: SparkSession, path: str, schema: T.StructType, encoding: str) -> DataFrame:
    """Reads headed CSV in a single-byte encoding with a declared schema.

    'windows-1252' is read as ISO-8859-1 and its 0x80-0x9F range translated, since
    the CSV reader does not accept that encoding name.
    """
    cp1252 = encoding.lower().replace("_", "-") in ("windows-1252", "cp1252")
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "ISO-8859-1" if cp1252 else encoding)
        .csv(path)
    )
    if not cp1252:
        return df
    latin = "".join(chr(c) for c in range(0x80, 0xA0))
    return df.withColumns(
        {f.name: F.translate(F.col(f.name), latin, CP1252_HIGH) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    )


# Fixed schemas of the report tables the dashboards read.
REPORT_SCHEMAS = {
    "wide_profile": "Neighborhood string, "
    + ", ".join(
        f"{c} double"
        for c in [
            "length_of_listing_name", "length_of_summary", "length_of_description",
            "name_tf_idf_sum", "summary_tf_idf_sum", "description_tf_idf_sum",
            "name_ARI", "summary_ARI", "description_ARI",
            "name_polarity", "summary_polarity", "description_polarity",
            "name_subjectivity", "summary_subjectivity", "description_subjectivity",
            "price", "review_scores_rating", "reviews_per_month",
        ]
    ),
    "long_profile": "Neighborhood string, Metric string, Value double, price double, "
    "review_scores_rating double, reviews_per_month double",
    "summary_word_counts": "Word string, Count long, Neighborhood string",
    "combined_word_counts": "Word string, Neighborhood string, Count long",
}


def read_report(spark: SparkSession, path: str, kind: str, encoding: str = "UTF-8") -> DataFrame:
    """Reads a headed report CSV of a known kind with its fixed schema."""
    schema = T.StructType.fromDDL(REPORT_SCHEMAS[kind])
    if encoding.lower().replace("_", "-") in ("windows-1252", "cp1252"):
        return read_encoded(spark, path, schema, encoding)
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
