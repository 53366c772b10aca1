"""Read JSON files that each contain a single array of flat objects.

Large files are split into byte ranges and read in parallel. A range alone does not reveal its
nesting depth or whether it starts inside a string, so a first pass summarises each range for both
cases. Cumulative sums over those summaries then give the parser state for every range.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    every,
    explode,
    from_json,
    isnull,
    least,
    lit,
    schema_of_variant,
    sequence,
    struct,
    try_validate_utf8,
    when,
)

from docledger.functions.text import parse_iso_date, let, quoted
from docledger.session import fan_out, materialize_to_scratch, materialize_with_metrics
from docledger.sources.blobs import flat_map, list_files
from docledger.sources.files import open_file
from docledger.sources.json_pieces import (
    ParserPosition,
    normalise_json_array,
    read_json_fragment,
    summarise_range,
)

SPLIT_BYTES = 8 << 20
_HEAD_BYTES = 4096

# Accepted variant types for each column type.
_JSON_TYPES = {
    "string": "STRING",
    "date": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
}
_VALUE_TYPES = {str: "string", int: "bigint", float: "double", bool: "boolean"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_json_records(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str],
    key: str,
    value: str | float | bool,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the objects whose `key` equals `value`, as the file name (`path`) and typed columns.

    `types` maps keys to `string`, `int`, `bigint`, `double`, `boolean` or `date`. Values of another
    JSON type become null, and other keys may nest to any depth. A file that is not a single valid
    array produces no rows. Values are parsed as variants because Spark's JSON source would coerce
    numbers to strings, and would also accept a top-level object.

    `split_bytes` does not affect results. A task buffers about that many bytes, or one element.
    """
    fields = list({key: None, **types})
    columns = [
        _cast_field(field, types[field]).alias(f"value{n}")
        for n, field in enumerate(types)
    ]
    matches_filter = _cast_field(key, _VALUE_TYPES[type(value)]) == value

    def parse_splits(splits_df: DataFrame) -> DataFrame:
        """Return the matching records, plus one `broken` row for each malformed fragment."""
        records = coalesce(
            _parse_records(col("piece").cast("string"), fields), array(lit(None))
        )
        records_df = read_json_fragments(splits_df, fields).select(
            "source", explode(records).alias("record")
        )
        is_malformed = isnull("record")
        return records_df.filter(is_malformed | matches_filter).select(
            "source", is_malformed.alias("broken"), *columns
        )

    listing_df = list_files(spark, folder)
    listing_df, metrics = materialize_with_metrics(
        listing_df, "files", largest=F.max("size_bytes")
    )
    is_large = col("size_bytes") > split_bytes
    full_range = {"start": _place(lit(0)), "stop": _place(col("size_bytes"))}
    result_df = parse_splits(
        listing_df.filter(~is_large).withColumns(full_range)
    ).filter("not broken")
    if (metrics["largest"] or 0) > split_bytes:
        split_records_df = materialize_to_scratch(
            parse_splits(split_files(listing_df.filter(is_large), split_bytes)),
            "records",
        )
        malformed_df = split_records_df.filter("broken").select("source").distinct()
        result_df = result_df.union(
            split_records_df.join(malformed_df, "source", "left_anti")
        )
    return result_df.drop("broken").toDF("path", *types)


def split_files(listing_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per byte range of each file, with a `ParserPosition` for `start` and `stop`.

    Files that are not arrays, or have unbalanced quotes or brackets, are dropped. They might
    contain no element boundary, and would then be read in full.
    """

    def scan_range(source: str, path: str, start: int, stop: int) -> list[tuple]:
        try:
            with open_file(path) as file:
                head = (
                    file.read_at(min(stop, _HEAD_BYTES), 0).lstrip()
                    if not start
                    else b""
                )
                may_be_array = head[:1] in (b"", b"[")
                return [
                    (
                        source,
                        path,
                        start,
                        stop,
                        may_be_array,
                        *summarise_range(file, start, stop),
                    )
                ]
        except FileNotFoundError:
            return [(source, path, start, stop, False, 0, 0, 0)]

    start_offsets = sequence(
        lit(0), col("size_bytes") - 1, lit(split_bytes).cast("bigint")
    )
    ranges_df = listing_df.withColumn("start", explode(start_offsets)).select(
        "source",
        "path",
        "start",
        least(col("start") + split_bytes, "size_bytes").alias("stop"),
    )
    range_stats_df = flat_map(
        fan_out(ranges_df, "source", "start"),
        scan_range,
        "source string, path string, start bigint, stop bigint, may_be_array boolean, "
        "quotes bigint, from_outside bigint, from_inside bigint",
    )
    # Each window partition has one row per range, about 130,000 for a 1 TB file.
    file_window = Window.partitionBy("source")
    quote_count, depth = (
        F.sum(name).over(file_window.orderBy("start")) for name in ("quotes", "change")
    )
    starts_in_string = (quote_count - col("quotes")) % 2 == 1
    depth_delta = when(starts_in_string, col("from_inside")).otherwise(
        col("from_outside")
    )
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("change").over(file_window) == 0
    )
    splits_df = range_stats_df.withColumn("change", depth_delta).select(
        "source",
        "path",
        _place(col("start"), starts_in_string, depth - col("change")).alias("start"),
        _place(col("stop"), quote_count % 2 == 1, depth).alias("stop"),
        (is_balanced & every("may_be_array").over(file_window)).alias("is_plausible"),
    )
    return splits_df.filter("is_plausible").drop("is_plausible")


def read_json_fragments(splits_df: DataFrame, fields: list[str]) -> DataFrame:
    """Return each split's `source` and fragment (`piece`), which is null if missing or invalid."""

    def read_split(source: str, path: str, start: dict, stop: dict) -> list[tuple]:
        try:
            with open_file(path) as file:
                fragment = read_json_fragment(
                    file, ParserPosition(**start), ParserPosition(**stop)
                )
        except FileNotFoundError:
            return [(source, None)]
        return [(source, normalise_json_array(fragment, fields))]

    repartitioned_df = fan_out(
        splits_df.select("source", "path", "start", "stop"), "source", "start"
    )
    return flat_map(repartitioned_df, read_split, "source string, piece binary")


def _place(
    offset: Column, in_string: Column | bool = False, depth: Column | int = 0
) -> Column:
    values = offset, in_string, depth
    return struct(
        *(lit(value).alias(name) for name, value in zip(ParserPosition._fields, values))
    )


def _parse_records(fragment: Column, fields: list[str]) -> Column:
    """Parse the output of `normalise_json_array` into records, or null if it is malformed.

    The array is wrapped in an object because Spark only reports corrupt records inside objects.
    """
    record_schema = ", ".join(f"{quoted(field)}: variant" for field in fields)
    wrapped = concat(lit('{"list":'), try_validate_utf8(fragment), lit("}"))
    parsed = from_json(
        wrapped,
        f"list array<struct<{record_schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return let(parsed, lambda result: when(result["damage"].isNull(), result["list"]))


def _cast_field(field: str, sql_type: str) -> Column:
    value = col("record")[field]
    typed = (
        parse_iso_date(value.cast("string"))
        if sql_type == "date"
        else value.try_cast(sql_type)
    )
    if sql_type == "double":
        typed = when(F.abs(typed) < float("inf"), typed)
    return when(schema_of_variant(value).rlike(f"^({_JSON_TYPES[sql_type]})"), typed)
