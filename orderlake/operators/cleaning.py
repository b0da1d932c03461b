"""Cleaning the scanned feed into typed order lines, and the rows it rejects.

The rules run in a fixed order and the first one a row fails is its reject
reason:

1. ``missing_value``: a business column is NULL (after the token rule);
2. ``bad_date``: order or ship date is not a calendar date in an accepted layout;
3. ``bad_number``: sales, profit or quantity is not a finite decimal number;
4. ``non_positive_sales``: sales rounded half-even to four places is not above 0.

A row that passes but holds what its columns cannot, such as a row_id that is
not an integer or an amount of 10^10 or more, fails the job by name.

Kept rows have their text trimmed (``order_id`` excepted), money rounded to
four places, quantity truncated toward zero and an unparseable discount set to
0. Everything is one narrow projection: no shuffle, whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_feed_date
from orderlake.functions.numbers import parse_decimal, round_money
from orderlake.functions.text import unicode_trim
from orderlake.schemas import CLEAN_LINE, FEED_COLUMNS, MONEY, RATE, RECEIVED_AT, ROW_ID_TEXT, TRIMMED_COLUMNS

REASONS = ("missing_value", "bad_date", "bad_number", "non_positive_sales")

_REASON = "_reject_reason"


def _typed_columns() -> dict[str, Column]:
    return {
        "order_date": parse_feed_date("order_date"),
        "ship_date": parse_feed_date("ship_date"),
        "sales": round_money(parse_decimal("sales")),
        "profit": round_money(parse_decimal("profit")),
        "quantity": parse_decimal("quantity"),
        "discount": F.coalesce(round_money(parse_decimal("discount")), F.lit(0)),
    }


# Types that parsed numbers have to fit in.
_FITS = {"sales": MONEY, "profit": MONEY, "quantity": "int", "discount": RATE}


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Scanned feed rows with typed values and ``_reject_reason`` (NULL when kept).

    Keeps the raw text of ``row_id`` and ``order_id`` and ``received_at`` when present.
    Each value is parsed once, in its own projection, and the reason is derived
    from the parsed columns, so the generated code stays small.
    """
    typed = _typed_columns()
    any_null = F.lit(False)
    for c in FEED_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    # Carry only what later steps read: the raw text of parsed values is
    # dropped here, which keeps the generated code within the JIT's limits.
    carried = [c for c in scanned.columns if c not in typed]
    parsed = scanned.select(
        *carried,
        *[col.alias(f"_t_{name}") for name, col in typed.items()],
        any_null.alias("_any_null"),
    )

    def t(name):
        return F.col(f"_t_{name}")

    reason = (
        F.when(F.col("_any_null"), F.lit(REASONS[0]))
        .when(t("order_date").isNull() | t("ship_date").isNull(), F.lit(REASONS[1]))
        .when(t("sales").isNull() | t("profit").isNull() | t("quantity").isNull(), F.lit(REASONS[2]))
        .when(t("sales") <= 0, F.lit(REASONS[3]))
    )
    # The reason decides which rows stay, so these checks run whatever columns are read.
    row_id = F.col("row_id").try_cast("bigint")
    reason = reason.when(row_id.isNull(), F.raise_error(F.concat(F.lit("row_id is not an integer: "), F.col("row_id"))).cast("string"))
    for name, kind in _FITS.items():
        message = F.concat(F.lit(f"{name} of row_id "), F.col("row_id"), F.lit(f" does not fit {kind if isinstance(kind, str) else kind.simpleString()}: "), t(name).cast("string"))
        reason = reason.when(t(name).try_cast(kind).isNull(), F.raise_error(message).cast("string"))
    with_reason = parsed.withColumn(_REASON, reason)
    out = []
    for field in CLEAN_LINE.fields:
        name = field.name
        if name == "row_id":
            out.append(row_id.alias(name))
        elif name in _FITS:
            out.append(t(name).try_cast(_FITS[name]).alias(name))
        elif name in typed:
            out.append(t(name).alias(name))
        elif name in TRIMMED_COLUMNS:
            out.append(unicode_trim(name).alias(name))
        else:
            out.append(F.col(name))
    out.append(F.col(ROW_ID_TEXT if ROW_ID_TEXT in scanned.columns else "row_id").alias("_raw_row_id"))
    if RECEIVED_AT in scanned.columns:
        out.append(F.col(RECEIVED_AT))
    out.append(F.col(_REASON))
    return with_reason.select(*out)


def clean_lines(scanned: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Typed, cleaned order lines; repeated rows and repeated row ids stay.

    A kept row whose row_id is not an integer fails the job.
    """
    cols = [f.name for f in CLEAN_LINE.fields]
    if keep_received_at and RECEIVED_AT in scanned.columns:
        cols.append(RECEIVED_AT)
    return classify_lines(scanned).where(F.col(_REASON).isNull()).select(*cols)


def feed_rejects(scanned: DataFrame) -> DataFrame:
    """Every feed row that cleaning drops, with the first rule it fails.

    Together with ``clean_lines`` it accounts for every feed row. ``row_id`` is
    the feed's own text if the scan kept it.
    """
    classified = classify_lines(scanned)
    received = F.col(RECEIVED_AT) if RECEIVED_AT in scanned.columns else F.lit(None).cast("timestamp")
    return classified.where(F.col(_REASON).isNotNull()).select(
        F.col("_raw_row_id").alias("row_id"),
        "order_id",
        received.alias(RECEIVED_AT),
        F.col(_REASON).alias("reason"),
    )


# Expected-result SQL (DuckDB) stating the same rules over a table named order_feed.

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _whitespace_sql() -> str:
    from orderlake.functions.text import UNICODE_WHITESPACE

    return "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _feed_ctes(source: str = "order_feed") -> str:
    from orderlake.schemas import NULL_TOKENS

    ws = _whitespace_sql()
    tokens = _sql_list(NULL_TOKENS)
    scanned = ",\n    ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in FEED_COLUMNS)

    def date(c):
        t = f"trim({c}, {ws})"
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
        )

    def money(c, t):
        return f"TRY_CAST(round_even(TRY_CAST({c} AS DECIMAL(38,18)), 4) AS {t})"

    any_null = " OR ".join(f"{c} IS NULL" for c in FEED_COLUMNS)
    return f"""scanned AS (
  SELECT
    {scanned},
    received_at
  FROM {source}
),
typed AS (
  SELECT *,
    {date('order_date')} AS _order_date,
    {date('ship_date')} AS _ship_date,
    {money('sales', 'DECIMAL(14,4)')} AS _sales,
    {money('profit', 'DECIMAL(14,4)')} AS _profit,
    TRY_CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,18))) AS INTEGER) AS _quantity,
    COALESCE({money('discount', 'DECIMAL(6,4)')}, 0::DECIMAL(6,4)) AS _discount
  FROM scanned
),
classified AS (
  SELECT *,
    CASE WHEN {any_null} THEN 'missing_value'
         WHEN _order_date IS NULL OR _ship_date IS NULL THEN 'bad_date'
         WHEN _sales IS NULL OR _profit IS NULL OR _quantity IS NULL THEN 'bad_number'
         WHEN _sales <= 0 THEN 'non_positive_sales' END AS reason
  FROM typed
)"""


def _clean_select(with_received_at: bool) -> str:
    ws = _whitespace_sql()
    cols = []
    for f in CLEAN_LINE.fields:
        n = f.name
        if n == "row_id":
            cols.append("CAST(row_id AS BIGINT) AS row_id")
        elif n in ("order_date", "ship_date", "sales", "profit", "quantity", "discount"):
            cols.append(f"_{n} AS {n}")
        elif n in TRIMMED_COLUMNS:
            cols.append(f"trim({n}, {ws}) AS {n}")
        else:
            cols.append(n)
    if with_received_at:
        cols.append("received_at")
    return "SELECT " + ", ".join(cols) + " FROM classified WHERE reason IS NULL"


FEED_CTES = _feed_ctes()


def clean_lines_cte(source: str = "order_feed") -> str:
    """CTE chain over ``source`` ending in clean and clean_arrivals (with received_at)."""
    return f"{_feed_ctes(source)},\nclean AS ({_clean_select(False)}),\nclean_arrivals AS ({_clean_select(True)})"


# CTE chain ending in clean (clean lines) and clean_arrivals (with received_at).
CLEAN_LINES_CTE = clean_lines_cte()

SCAN_FEED_SQL = f"WITH {FEED_CTES} SELECT * FROM scanned"

CLEAN_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

FEED_REJECTS_SQL = f"WITH {FEED_CTES} SELECT row_id, order_id, received_at, reason FROM classified WHERE reason IS NOT NULL"
