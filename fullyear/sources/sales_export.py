"""Export sales as a folder of period files."""

import re
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lpad

from fullyear.schemas import SALES_FILE_HEADER, SALES_FILE_SEPARATOR, SALES_FILE_SUFFIX
from fullyear.sources.paths import move_files, create_empty_folder, open_path

_RECORDS_PER_FILE = 2_000_000


def write_sales_folder(sales: DataFrame, folder: str) -> None:
    """Write sales into a new folder that `scan_sales` can read.

    Large periods are split across multiple files so that they can be read back in parallel.
    """
    file_system, base_path = open_path(
        sales.sparkSession, create_empty_folder(sales.sparkSession, folder)
    )
    period = concat("year", lpad(col("month").cast("string"), 2, "0"))
    fields = [col(name).alias(header) for header, name in SALES_FILE_HEADER.items()]
    (
        sales.select(period.alias("period"), *fields)
        .hint("rebalance", "period")
        .write.partitionBy("period")
        .option("maxRecordsPerFile", _RECORDS_PER_FILE)
        .csv(
            f"{folder}/_parts",
            sep=SALES_FILE_SEPARATOR,
            header=True,
            escape='"',
            quoteAll=True,
            compression="gzip",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )

    # Rename Spark's generated part files, since a period file's name must start with YYMM.
    staging_path = f"{base_path}/_parts"
    entries = file_system.get_file_info(fs.FileSelector(staging_path, recursive=True))
    part_files = sorted(
        entry.path for entry in entries if entry.base_name.startswith("part-")
    )
    source_to_target = {}
    for index, path in enumerate(part_files):
        period_label = unquote(re.search(r"period=([^/]*)/[^/]*$", path)[1])
        source_to_target[path] = (
            f"{base_path}/{period_label}_{index:05}.csv{SALES_FILE_SUFFIX}"
        )
    move_files(file_system, source_to_target)
    file_system.delete_dir(staging_path)
