"""DuckDB SQL fragments shared by the other ``_sql`` modules. Each table is exposed as a view of the same name."""

FEATURES = ("mean_intensity", "contrast", "sharpness", "noise_level")
FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature)"

READING_SETS = """(
    SELECT 'baseline' AS dataset, * FROM baseline_readings
    UNION ALL SELECT 'clean', * FROM clean_readings
    UNION ALL SELECT 'current', * FROM current_readings
)"""


def normalize_label_sql(expr: str) -> str:
    """Build SQL that lowercases a label and trims Unicode whitespace, returning null if the result is empty."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"nullif(lower(regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')), '')"


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def to_utc_sql(expr: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def unpivot_features_sql(table: str) -> str:
    """Build SQL that unpivots the features into ``feature`` (name) and ``x`` (value), dropping non-finite values."""
    unpivoted_sql = f"SELECT *, unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS x FROM {table}"
    return f"(SELECT * FROM ({unpivoted_sql}) WHERE isfinite(x))"


def severity(psi: str) -> str:
    """Build SQL that maps a population stability index (PSI) to a severity level."""
    return f"CASE WHEN {psi} > 0.2 THEN 'critical' WHEN {psi} > 0.1 THEN 'warning' WHEN {psi} <= 0.1 THEN 'none' END"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a string as a double, returning null unless it is a finite decimal number."""
    pattern = r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null_sql(f'TRY_CAST({expr} AS DOUBLE)')} END"


ALL_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURES)
CAPTURE_DATE = f"{to_utc_sql('captured_at')}::DATE"
BIN_NO = "len(list_filter(range(1, 10), lambda i: i * ((hi - lo) / 10) + lo <= x))"
JENSEN_SHANNON = """sqrt(greatest(0, sum(
    CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END
) / 2))"""

RAW_IMAGES = (
    f"(SELECT * REPLACE ({normalize_label_sql('label')} AS label) FROM image_features)"
)
ELIGIBLE_IMAGES = f"""(
    SELECT * FROM {RAW_IMAGES} WHERE label IS NOT NULL AND {ALL_FINITE}
    QUALIFY count(*) OVER (PARTITION BY label) > 1
)"""

# The non-blank lines of the sensor files, numbered from 1 and split into unquoted fields.
FILE_LINES = r"""(
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(
            CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_id, list_filter(string_split_regex(csv_text, '\r?\n'), lambda l: l ~ '(?s).*\S.*') AS lines
              FROM stream_files)
    )
)"""
