"""Column groups and explicit schemas shared across the library."""

MEASURES = ("units", "revenue")
PERIOD = ("year", "month")
SERIES_KEY = ("outlet_id", "product_class")
PANEL_KEY = (*SERIES_KEY, *PERIOD)
PANEL_VALUES = ("n_lines", *MEASURES)
PROFILE_KEY = ("product_class", "month")
LINE_FIELDS = ("outlet_id", "product_code", "source", *MEASURES)

# Measures are summed as decimals so that totals do not depend on partitioning.
MEASURE_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"

ARCHIVE_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"
CATALOG_SCHEMA = "product_code string, type_code string"
LINE_FIELDS_SCHEMA = (
    "outlet_id bigint, product_code string, source string, "
    f"units {MEASURE_TYPE}, revenue {MEASURE_TYPE}"
)
DELIVERED_LINES_SCHEMA = (
    f"file_name string, received_at timestamp, {LINE_FIELDS_SCHEMA}"
)
SALES_SCHEMA = f"file_name string, year string, month int, {LINE_FIELDS_SCHEMA}"
PANEL_SCHEMA = (
    "outlet_id bigint, product_class string, year string, month int, "
    f"n_lines bigint, units {TOTAL_TYPE}, revenue {TOTAL_TYPE}"
)

# Maps the header names in the data collectors' sales files to internal column names.
SALES_FILE_HEADER = {
    "pdf_phy_id": "outlet_id",
    "tx_aic_code": "product_code",
    "fonte": "source",
    "unita": "units",
    "euro": "revenue",
}
SALES_FILE_SEPARATOR = ";"
SALES_FILE_SUFFIX = ".gz"
CATALOG_FILE_SEPARATOR = "|"

# Field values parsed as null in catalog and sales files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
