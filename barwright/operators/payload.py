"""Archived vendor responses to typed, judged and enriched bars.

Each body is parsed once into a Variant.  Entries are then exploded and typed
with ordinary column expressions, which Spark compiles to generated code
(higher-order lambdas over the array would be interpreted per element).  A
batch is accepted or rejected as a whole by a window over its response; its
entries are bounded by the vendor's per-request limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions import parsing as P

PRICE_FIELDS = schemas.PRICE_COLUMNS


def with_status(responses: DataFrame) -> DataFrame:
    """Adds ``status`` ('error', 'empty' or 'ok'), ``message`` and the parsed ``entries``.

    'error': HTTP status other than 200 (or none), no body, a body that is not
    one JSON object, a body ``status`` of exactly 'error', or ``values`` that
    is present but not a list.  'empty': ``values`` absent, null or [].
    """
    v, values, entries = F.col("_object"), F.col("_values"), F.col("_entries")
    is_object = v.isNotNull()
    judged = P.with_object(responses, "body", "_object").select(
        "*", P.field(v, "values").alias("_values"), F.try_variant_get(v, "$.values", "array<variant>").alias("_entries")
    )
    body_error = F.coalesce(F.try_variant_get(v, "$.status", "string") == "error", F.lit(False))
    values_not_list = values.isNotNull() & ~F.is_variant_null(values) & entries.isNull()
    error = (
        F.col("http_status").isNull() | (F.col("http_status") != 200) | ~is_object | body_error
        | F.coalesce(values_not_list, F.lit(False))
    )
    status = F.when(error, "error").when(F.coalesce(F.size(entries), F.lit(0)) <= 0, "empty").otherwise("ok")
    message = F.when((status == "error") & is_object, P.as_text(P.field(v, "message")))
    return judged.select(*responses.columns, status.alias("status"), message.alias("message"), "_entries")


def payload_status(responses: DataFrame) -> DataFrame:
    return with_status(responses).select("response_id", "run_id", "symbol", "status", "message")


ENTRY_FIELDS = ["datetime", *PRICE_FIELDS, "volume"]
TYPED_COLUMNS = ["trading_date", *PRICE_FIELDS, "volume", "verdict"]


def explode_entries(ok_rows: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """One row per ``values`` entry of ok responses, typed and judged; with ``outer`` also one for a response without entries.

    Entries are exploded first, so their parsing runs as generated code with
    shared subexpressions: each leaf is extracted once into its own columns.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    rows = ok_rows.select(*keep, explode("_entries").alias("_pos", "_e"))
    leaves = rows.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("entry_no"),
        *[c for name in ENTRY_FIELDS for c in P.leaf_columns(F.col("_e"), name)],
    )
    date_text = F.when(F.col("datetime_k") == "STRING", F.try_variant_get(F.col("datetime_v"), "$", "string"))
    typed = leaves.select(
        *keep, "entry_no", P.iso_date(date_text).alias("trading_date"),
        *[P.price_of(n).alias(n) for n in PRICE_FIELDS], P.volume_of("volume").alias("volume"),
        (P.missing_or_nan("open") | P.missing_or_nan("close")).alias("_raw_missing"),
    )
    any_null = F.lit(False)
    for c in [*PRICE_FIELDS, "volume"]:
        any_null = any_null | F.col(c).isNull()
    verdict = (
        F.when(F.col("trading_date").isNull(), "bad")
        .when(F.col("_raw_missing"), "drop")
        .when(any_null, "bad")
        .otherwise("keep")
    )
    return typed.withColumn("verdict", verdict).drop("_raw_missing")


def typed_entries(responses: DataFrame, *keep: str) -> DataFrame:
    ok = with_status(responses).where(F.col("status") == "ok")
    return explode_entries(ok, "response_id", *keep)


def verdict_counts(entries: DataFrame, *keys: str) -> DataFrame:
    """Per response: kept, dropped and bad entries, and ``accepted`` (no bad entry).

    Entries of one response come from one input row, so the partial aggregate
    reduces them to one row per response before the shuffle.
    """
    counts = entries.groupBy("response_id", *keys).agg(
        F.count_if(F.col("verdict") == "keep").alias("kept"),
        F.count_if(F.col("verdict") == "drop").alias("dropped"),
        F.count_if(F.col("verdict") == "bad").alias("bad"),
    )
    return counts.withColumn("accepted", F.col("bad") == 0)


def with_batch_verdict(entries: DataFrame) -> DataFrame:
    """Adds ``accepted``: no entry of the same response is bad.

    A response holds at most the vendor's per-request limit of entries, so
    the window groups are small and bounded.
    """
    per_response = Window.partitionBy("response_id")
    return entries.withColumn("accepted", F.count_if(F.col("verdict") == "bad").over(per_response) == 0)


def typed_bars(responses: DataFrame) -> DataFrame:
    """One row per ``values`` entry of each ok response, typed and judged."""
    return typed_entries(responses).select("response_id", "entry_no", *TYPED_COLUMNS)


def drop_incomplete_bars(responses: DataFrame) -> DataFrame:
    """Typed entries minus those dropped for a missing open or close; 'bad' ones stay."""
    return typed_bars(responses).where(F.col("verdict") != "drop")


def reject_bad_batches(responses: DataFrame) -> DataFrame:
    """Per ok response: verdict counts and whether the whole batch is accepted."""
    return verdict_counts(typed_entries(responses, "run_id", "symbol"), "run_id", "symbol").select(
        "response_id", "run_id", "symbol", "kept", "dropped", "bad", "accepted"
    )


DECODED_COLUMNS = ["response_id", "entry_no", "symbol", "trading_date", *PRICE_FIELDS, "volume"]


def decoded_entries(responses: DataFrame, *extra: str) -> DataFrame:
    """Kept entries of accepted responses, with the requested symbol and ``extra`` columns."""
    entries = with_batch_verdict(typed_entries(responses, "symbol", *extra))
    return entries.where(F.col("accepted") & (F.col("verdict") == "keep")).drop("accepted", "verdict")


def payload_decode(responses: DataFrame) -> DataFrame:
    """One typed bar per usable entry; dates outside the request and repeats are kept."""
    return decoded_entries(responses).select(DECODED_COLUMNS)


def fetch_window_filter(responses: DataFrame, *extra: str) -> DataFrame:
    """Decoded bars inside their own request's ``[start_date, end_date)``."""
    bars = decoded_entries(responses, "start_date", "end_date", *extra)
    inside = (F.col("trading_date") >= F.col("start_date")) & (F.col("trading_date") < F.col("end_date"))
    return bars.where(inside).select(*DECODED_COLUMNS, *extra)


def universe_scan(universe: DataFrame) -> DataFrame:
    """One row per exact symbol; the smallest non-null sector wins; NULL if none."""
    return universe.groupBy("symbol").agg(F.min("sector").alias("sector"))


def sector_enrich(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of universe symbols, stamped with the configured sector.

    The universe is reduced to one row per symbol first, so repeats never
    duplicate bars.  The join strategy is left to the optimizer: the
    universe is broadcast only when its measured size is under the broadcast
    threshold, and shuffled otherwise.
    """
    return bars.join(universe_scan(universe), "symbol", "inner")


def attempt_resolution(responses: DataFrame) -> DataFrame:
    """Per (run_id, symbol): the response that counts, attempts used, and the outcome.

    Rows are tried in ``requested_at`` then ``response_id`` order; the first
    accepted-ok or empty response is final.  Without one the pair 'failed'.
    """
    entries = F.when(F.col("status") == "ok", F.col("_entries"))
    response = ["run_id", "symbol", "response_id", "requested_at", "status"]
    rows = explode_entries(with_status(responses).withColumn("_entries", entries), *response, outer=True)
    rows = rows.groupBy(*response).agg(F.count_if(F.col("verdict") == "bad").alias("bad")).select(
        "run_id", "symbol", "response_id", "requested_at",
        F.when((F.col("status") == "ok") & (F.col("bad") == 0), "ok")
        .when(F.col("status") == "empty", "empty").alias("success"),
    )
    order = Window.partitionBy("run_id", "symbol").orderBy("requested_at", "response_id")
    ranked = rows.withColumn("_try", F.row_number().over(order))
    first = F.min(F.when(F.col("success").isNotNull(), F.struct("_try", "response_id", "success")))
    return ranked.groupBy("run_id", "symbol").agg(first.alias("_first"), F.count("*").alias("_rows")).select(
        "run_id", "symbol",
        F.col("_first.response_id").alias("response_id"),
        F.coalesce(F.col("_first._try"), F.col("_rows")).cast("long").alias("attempts"),
        F.coalesce(F.col("_first.success"), F.lit("failed")).alias("outcome"),
    )


# -- Reference SQL (DuckDB) over the ``vendor_responses`` and ``universe`` views --

def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _price_sql(name: str) -> str:
    kind = f"json_type(e, '$.{name}')"
    text = _trimmed(f"json_extract_string(e, '$.{name}')")
    number = (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(e, '$.{name}') AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{P.DECIMAL_TEXT[1:-1]}') THEN TRY_CAST({text} AS DOUBLE) END"
    )
    return f"CASE WHEN isfinite({number}) THEN CAST(printf('%.4f', {number}) AS DOUBLE) END"


def _volume_sql() -> str:
    kind = "json_type(e, '$.volume')"
    text = _trimmed("json_extract_string(e, '$.volume')")
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract(e, '$.volume') AS BIGINT) "
        f"WHEN {kind} = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(e, '$.volume') AS DOUBLE)) AS BIGINT) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{P.INTEGER_TEXT[1:-1]}') THEN TRY_CAST({text} AS BIGINT) END"
    )


def _missing_sql(name: str) -> str:
    kind = f"json_type(e, '$.{name}')"
    text = _trimmed(f"json_extract_string(e, '$.{name}')")
    return f"({kind} IS NULL OR {kind} = 'NULL' OR ({kind} = 'VARCHAR' AND lower({text}) = 'nan'))"


PAYLOAD_CTES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
    FROM vendor_responses
),
statused AS (
    SELECT *,
        CASE WHEN http_status IS NULL OR http_status <> 200 OR b IS NULL
                  OR coalesce(json_type(b, '$.status') = 'VARCHAR' AND json_extract_string(b, '$.status') = 'error', false)
                  OR coalesce(json_type(b, '$.values') NOT IN ('ARRAY', 'NULL'), false) THEN 'error'
             WHEN json_type(b, '$.values') IS NULL OR json_type(b, '$.values') = 'NULL'
                  OR json_array_length(b, '$.values') = 0 THEN 'empty'
             ELSE 'ok' END AS status
    FROM parsed
),
status AS (
    SELECT *, CASE WHEN status = 'error' AND b IS NOT NULL AND json_type(b, '$.message') = 'VARCHAR'
                   THEN json_extract_string(b, '$.message') END AS message
    FROM statused
),
entries AS (
    SELECT s.response_id, s.run_id, s.symbol, s.start_date, s.end_date, CAST(i + 1 AS INTEGER) AS entry_no,
           json_extract(s.b, '$.values[' || i || ']') AS e
    FROM status s, range(CAST(json_array_length(s.b, '$.values') AS BIGINT)) t(i)
    WHERE s.status = 'ok'
),
typed AS (
    SELECT response_id, run_id, symbol, start_date, end_date, entry_no,
        CASE WHEN json_type(e, '$.datetime') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(e, '$.datetime'), '{P.ISO_DATE_TEXT[1:-1]}')
             THEN TRY_CAST(json_extract_string(e, '$.datetime') AS DATE) END AS trading_date,
        {_price_sql('open')} AS open, {_price_sql('high')} AS high,
        {_price_sql('low')} AS low, {_price_sql('close')} AS close,
        {_volume_sql()} AS volume,
        {_missing_sql('open')} OR {_missing_sql('close')} AS raw_missing
    FROM entries
),
judged AS (
    SELECT *, CASE WHEN trading_date IS NULL THEN 'bad' WHEN raw_missing THEN 'drop'
                   WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad'
                   ELSE 'keep' END AS verdict
    FROM typed
),
batches AS (
    SELECT s.response_id, s.run_id, s.symbol,
           count_if(j.verdict = 'keep') AS kept, count_if(j.verdict = 'drop') AS dropped,
           count_if(j.verdict = 'bad') AS bad, count_if(j.verdict = 'bad') = 0 AS accepted
    FROM status s JOIN judged j USING (response_id)
    WHERE s.status = 'ok'
    GROUP BY 1, 2, 3
),
decoded AS (
    SELECT j.* FROM judged j JOIN batches a USING (response_id) WHERE a.accepted AND j.verdict = 'keep'
),
windowed_bars AS (
    SELECT * FROM decoded WHERE trading_date >= start_date AND trading_date < end_date
),
universe_scan AS (SELECT symbol, min(sector) AS sector FROM universe GROUP BY symbol),
enriched AS (
    SELECT w.*, u.sector FROM windowed_bars w JOIN universe_scan u ON u.symbol = w.symbol
),
tries AS (
    SELECT s.run_id, s.symbol, s.response_id,
        CASE WHEN s.status = 'ok' AND a.accepted THEN 'ok' WHEN s.status = 'empty' THEN 'empty' END AS success,
        row_number() OVER (PARTITION BY s.run_id, s.symbol ORDER BY s.requested_at, s.response_id) AS try
    FROM status s LEFT JOIN batches a USING (response_id)
),
resolution AS (
    SELECT run_id, symbol,
        arg_min(response_id, try) FILTER (WHERE success IS NOT NULL) AS response_id,
        CAST(coalesce(min(try) FILTER (WHERE success IS NOT NULL), count(*)) AS BIGINT) AS attempts,
        coalesce(arg_min(success, try) FILTER (WHERE success IS NOT NULL), 'failed') AS outcome
    FROM tries GROUP BY 1, 2
),
final_bars AS (
    SELECT e.* FROM enriched e JOIN resolution z ON z.response_id = e.response_id AND z.outcome = 'ok'
)
"""

_BAR = "response_id, entry_no, symbol, trading_date, open, high, low, close, volume"
PAYLOAD_STATUS_SQL = PAYLOAD_CTES + "SELECT response_id, run_id, symbol, status, message FROM status"
TYPED_BARS_SQL = PAYLOAD_CTES + "SELECT response_id, entry_no, trading_date, open, high, low, close, volume, verdict FROM judged"
DROP_INCOMPLETE_BARS_SQL = TYPED_BARS_SQL + " WHERE verdict <> 'drop'"
REJECT_BAD_BATCHES_SQL = PAYLOAD_CTES + "SELECT response_id, run_id, symbol, kept, dropped, bad, accepted FROM batches"
PAYLOAD_DECODE_SQL = PAYLOAD_CTES + f"SELECT {_BAR} FROM decoded"
FETCH_WINDOW_FILTER_SQL = PAYLOAD_CTES + f"SELECT {_BAR} FROM windowed_bars"
UNIVERSE_SCAN_SQL = "SELECT symbol, min(sector) AS sector FROM universe GROUP BY symbol"
SECTOR_ENRICH_SQL = PAYLOAD_CTES + f"SELECT {_BAR}, sector FROM enriched"
ATTEMPT_RESOLUTION_SQL = PAYLOAD_CTES + "SELECT run_id, symbol, response_id, attempts, outcome FROM resolution"
STREAM_PAYLOAD_INGEST_SQL = PAYLOAD_CTES + f"SELECT run_id, {_BAR}, sector FROM final_bars"
