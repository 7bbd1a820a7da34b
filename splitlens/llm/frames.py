"""Files of binary frames, written and read by Spark's text source on any file system it knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_frames(frames: DataFrame, path: str, last: bytes) -> None:
    """Write a binary column, one frame after another and nothing between them.

    The text writer puts a line separator after every row. Here that is `last`, an ASCII character
    with which every frame ends by its format; the rows come without it. Task commits, retries and
    remote file systems work as for any other output.
    """
    frames.select(F.col(frames.columns[0]).cast("string").alias("value")).write.text(path, lineSep=last.decode("ascii"))


def read_frames(spark: SparkSession, path: str, first: bytes) -> DataFrame:
    """What follows each occurrence of `first` in the files, up to the next: `file`, `block`, `frame`.

    Files are split by byte ranges. A task looks for `first` from the start of its range and reads on
    over its end to finish the last frame that begins inside. `block` is the start of the range; rows
    of a range come in file order.

    Spark would unpack files by their ending. Those that end in .gz are left packed, but are one range each.
    """
    codec = spark.sparkContext._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    packed = {"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: ".gz"}
    lines = spark.read.options(encoding="ISO-8859-1", lineSep=first.decode("latin-1"), **packed).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("frame"),
    )
