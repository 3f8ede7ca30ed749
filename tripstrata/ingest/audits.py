"""Pre-load audits of CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.csv_text import split_fields
from tripstrata.ingest.evolving import select_declared_columns
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources.csv_lines import CsvLines

PEEK_RECORDS = 5


def _arrival_order() -> Column:
    return F.struct("arrived_at", "file_id")


def count_records_per_file(delivery: CsvLines) -> DataFrame:
    """Count each file's records, and those that a load would pad or truncate to the header's column count."""
    header_widths = delivery.headers.select("file_id", F.size("names").alias("width"))
    counts = (
        delivery.records.join(broadcast_if_small(header_widths), "file_id")
        .select(
            "file_id",
            (F.size(split_fields("line_text")) - F.col("width")).alias("surplus"),
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS rows_loaded"),
            F.expr("count_if(surplus < 0) AS short_rows"),
            F.expr("count_if(surplus > 0) AS long_rows"),
        )
    )
    return delivery.files.drop("arrived_at").join(counts, "file_id", "left").fillna(0)


def peek(delivery: CsvLines, records: int = PEEK_RECORDS) -> DataFrame:
    """Preview the first records of each file as text, one row per field.

    Each task keeps only its first lines of a file before the shuffle, so large files don't increase the shuffle cost.
    """
    file_window = Window.partitionBy("file_id").orderBy("block", "line_no")
    first_lines = delivery.leading_lines(records + 1).withColumn(
        "place", F.row_number().over(file_window)
    )
    first_lines = first_lines.where(F.col("place") <= records + 1).withColumn(
        "fields", split_fields("line_text")
    )
    return (
        first_lines.withColumn("names", F.first("fields").over(file_window))
        .where("place > 1")
        .select(
            "file_id",
            "place",
            "fields",
            F.posexplode("names").alias("position", "column_name"),
        )
        .selectExpr(
            "file_id",
            "place - 1 AS row_no",
            "position + 1 AS ordinal",
            "column_name",
            "nullif(get(fields, position), '') AS field_text",
        )
    )


def detect_header_drift(delivery: CsvLines) -> DataFrame:
    """Compare each file's header with that of the first file to arrive.

    ``status`` is empty, same, case_only, reordered or changed. Added, missing and repeated names are lowercased.
    """
    headers = delivery.files.join(
        delivery.headers.select("file_id", "names"), "file_id", "left"
    )
    baseline = (
        headers.where(F.isnotnull("names"))
        .agg(F.min_by("names", _arrival_order()))
        .scalar()
    )
    headers_with_baseline = headers.withColumn("baseline", baseline).withColumns(
        {
            "own": F.expr("transform(names, name -> lower(name))"),
            "base": F.expr("transform(baseline, name -> lower(name))"),
        }
    )
    status = F.expr("""
        CASE WHEN names IS NULL THEN 'empty'
             WHEN names = baseline THEN 'same'
             WHEN own = base THEN 'case_only'
             WHEN sort_array(own) = sort_array(base) THEN 'reordered'
             ELSE 'changed' END
    """)

    def format_names(names: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(names)))

    return headers_with_baseline.select(
        "file_id",
        status.alias("status"),
        format_names(F.array_except("own", "base")).alias("added_names"),
        format_names(F.array_except("base", "own")).alias("missing_names"),
        format_names(
            F.expr("filter(own, (name, index) -> array_position(own, name) <= index)")
        ).alias("repeated_names"),
    )


def detect_resent_files(delivery: CsvLines) -> DataFrame:
    """Return each file's record count, the number seen in earlier files, and the earliest file it duplicates.

    Records are shuffled as SHA-256 digests and pre-aggregated per file, so a heavily duplicated record yields one row
    per file. Files are compared by a 192-bit, order-independent fingerprint of their (digest, copies) pairs.
    """
    arrivals = broadcast_if_small(
        delivery.files.select("file_id", _arrival_order().alias("arrival"))
    )
    digest_counts = (
        delivery.records.groupBy(
            "file_id", F.unhex(F.sha2("line_text", 256)).alias("digest")
        )
        .agg(F.expr("count(*) AS copies"))
        .join(arrivals, "file_id")
        .withColumn(
            "first_arrival", F.min("arrival").over(Window.partitionBy("digest"))
        )
    )
    file_stats = digest_counts.groupBy("file_id", "arrival").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(first_arrival < arrival, copies, 0)) AS seen_rows"),
        F.array(
            *(
                F.bit_xor(F.xxhash64(F.lit(salt), "digest", "copies"))
                for salt in range(3)
            )
        ).alias("fingerprint"),
    )
    original_file_id = F.min("arrival").over(
        Window.partitionBy("row_count", "fingerprint")
    )["file_id"]
    report = file_stats.select(
        "file_id",
        "row_count",
        "seen_rows",
        F.nullif(original_file_id, F.col("file_id")).alias("copy_of_file_id"),
    )
    return (
        delivery.files.select("file_id")
        .join(report, "file_id", "left")
        .fillna(0, ["row_count", "seen_rows"])
    )


def compute_weekly_coverage(delivery: CsvLines) -> DataFrame:
    """Return record and file counts per vendor and pickup week, and the file that contributed the most records.

    Weeks start on Monday. ``days_late`` is the number of days from the following Monday to that file's arrival.
    ``weeks_missing_before`` is the number of weeks without records since the vendor's previous week with data.
    """
    records = select_declared_columns(
        delivery, {name: TRIP_FILE_TYPES[name] for name in ("vendor_id", "pickup_at")}
    )
    previous_week = F.lag("week_start").over(
        Window.partitionBy("vendor_id").orderBy("week_start")
    )
    return (
        records.groupBy(
            "vendor_id",
            F.expr("next_day(to_date(pickup_at), 'Monday') - 7 AS week_start"),
            "file_id",
        )
        .agg(F.expr("count(*) AS records"))
        .dropna()
        .join(
            broadcast_if_small(delivery.files.select("file_id", "arrived_at")),
            "file_id",
        )
        .groupBy("vendor_id", "week_start")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(*) AS file_count"),
            F.expr("min(struct(-records, arrived_at, file_id)) AS main"),
        )
        .select(
            "vendor_id",
            "week_start",
            "records",
            "file_count",
            F.expr("main.file_id AS main_file_id"),
            F.expr("datediff(to_date(main.arrived_at), week_start + 7) AS days_late"),
            (F.datediff("week_start", previous_week) / 7 - 1)
            .cast("int")
            .alias("weeks_missing_before"),
        )
    )
