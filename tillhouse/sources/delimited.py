"""Read and write CSV files with a header, preserving quotes, line breaks and leading or trailing whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.sources.raw import create_file_stream_reader

# Column that holds the raw record when its field count doesn't match the schema.
MALFORMED = "malformed_record"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, output_dir: str) -> None:
    """Append rows to a directory as CSV files. Timestamps are written in UTC with microsecond precision."""
    timestamp_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    df.write.mode("append").options(
        **CSV_OPTIONS, **timestamp_options, quoteAll="true"
    ).csv(output_dir)


def stream_delimited(
    spark: SparkSession, input_dir: str, columns: Sequence[str], batch_bytes: int
) -> DataFrame:
    """Stream CSV records from a directory, with all fields as strings and the file path in source_file.

    The read fails if a file's header doesn't match the declared columns. Multiline CSV isn't splittable,
    so each file is read by one task: producers should deliver many files rather than one large file.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, MALFORMED)]
    )
    reader = create_file_stream_reader(spark, schema, batch_bytes).options(
        **CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        columnNameOfCorruptRecord=MALFORMED
    )
    return reader.csv(input_dir).withColumn("source_file", F.col("_metadata.file_path"))
