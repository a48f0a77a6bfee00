"""Shared column names, keys and table schemas.

Reporting areas publish one value per month and business. A business is identified by a *label* and an
optional *code*. A *series* is keyed by area and label, and a *release* is a single submission from one area.
"""

AREA = "area_id"
DATE = "sales_date"
CODE = "naics_code"
LABEL = "kind_of_business"
RELEASE = "release_id"

SERIES = (AREA, LABEL)
BUSINESS_KEY = (AREA, DATE, CODE, LABEL)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

MAX_MONTH_NAME_LENGTH = 3
MAX_CODE_LENGTH = 30
MAX_LABEL_LENGTH = 255

# Maps each long-format CSV header to its raw text column.
CSV_FIELDS = {
    "Year": "year_text",
    "Month": "month_text",
    "NAICS Code": "code_text",
    "Kind of Business": "label_text",
    "Sales": "sales_text",
}

STAGING_COLUMNS = (AREA, DATE, "year", "month", "month_name", CODE, LABEL, "sales")

STAGED_SALES = (
    "area_id bigint, sales_date date, year smallint, month tinyint, month_name string, "
    "naics_code string, kind_of_business string, sales decimal(18,2)"
)
MONTHLY_SALES = f"sales_id bigint, {STAGED_SALES}, created_at timestamp"
SALES_REVISIONS = (
    "revision_id bigint, area_id bigint, sales_date date, naics_code string, kind_of_business string, "
    "sales decimal(18,2), status string, published_at timestamp, received_at timestamp"
)
LONG_RECORDS = (
    "batch_id bigint, line_no int, area_id bigint, "
    "year_text string, month_text string, code_text string, label_text string, sales_text string"
)
SHEET_ROWS = "workbook string, sheet string, row_idx int, cells array<string>, is_numeric array<boolean>"
WORKBOOKS = "workbook_id bigint, area_id bigint, file_name string, received_at timestamp, content binary"
CSV_FILES = "file_id bigint, area_id bigint, file_name string, received_at timestamp, content string"
CATEGORIES = (
    "category_id bigint, parent_id bigint, naics_code string, kind_of_business string"
)
LABEL_LISTS = "list_name string, kind_of_business string"
