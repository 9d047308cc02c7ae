"""Validate API responses and classify rejections as expected (throttling, quota) or hard failures."""

from pyspark.sql import DataFrame

from quotemill.functions.parsing import is_json_string, try_parse_json_variant
from quotemill.functions.text import contains_any, quoted
from quotemill.ingest.shapes import ENTRIES, IS_VALID_PAYLOAD, top_level_field
from quotemill.operators.reshape import evaluate_once
from quotemill.sources.feeds import ENDPOINTS, MACRO_ENDPOINTS, NO_SYMBOL

# Top-level keys under which the vendor sends a notice, in order of precedence.
NOTICE_KEYS = ("Error Message", "Information", "Note")
# Phrases in vendor notices that indicate the request was throttled.
THROTTLE_PHRASES = (
    "maximum number",
    "api call frequency",
    "call volume",
    "higher api call",
)
# Phrases in vendor notices that indicate the quota is exhausted or the plan does not cover the request.
QUOTA_PHRASES = (
    "rate limit",
    "per day",
    "per minute",
    "premium endpoint",
    "premium feature",
    "higher api call",
    "api call frequency",
    "25 requests",
)

# The key includes the request fields because response_id may be a hash, and a collision must not drop a response.
RESPONSE_KEY = ["response_id", "endpoint", "symbol", "run_date"]
IS_MACRO = f"endpoint IN ({quoted(MACRO_ENDPOINTS)})"


def _notice_text(key: str) -> str:
    return f"if({is_json_string(top_level_field(key))}, {top_level_field(key, 'string')}, NULL)"


def _first_notice() -> str:
    cases = (
        f"WHEN {top_level_field(key)} IS NOT NULL THEN struct('{key}' AS key, {_notice_text(key)} AS message)"
        for key in NOTICE_KEYS
    )
    return f"CASE {' '.join(cases)} END"


_REJECTION_REASON = f"""CASE
    WHEN endpoint NOT IN ({quoted(ENDPOINTS)}) OR (coalesce(symbol, '') = '' AND NOT {IS_MACRO}) THEN 'bad_request'
    WHEN document IS NULL OR NOT payload RLIKE r'^\\s*[{{]' THEN 'not_json'
    WHEN {" OR ".join(f"{top_level_field(key)} IS NOT NULL" for key in NOTICE_KEYS)} THEN 'notice'
    WHEN ({IS_VALID_PAYLOAD}) IS NOT TRUE THEN 'bad_shape'
END"""

_OUTCOME = f"""CASE
    WHEN reason IS NULL THEN 'loaded'
    WHEN reason <> 'notice' THEN 'hard'
    WHEN {contains_any(_notice_text("Note"), THROTTLE_PHRASES)} THEN 'throttled'
    WHEN {contains_any(_notice_text("Information"), THROTTLE_PHRASES)} THEN 'throttled'
    WHEN {contains_any("notice.message", QUOTA_PHRASES)} THEN 'quota'
    ELSE 'hard'
END"""


def deduplicate_and_validate(
    responses: DataFrame, *rebalance_columns: str
) -> DataFrame:
    """Deduplicate responses and apply :func:`with_validation_result`. Duplicates are dropped map-side, before parsing.

    Rebalancing by ``rebalance_columns`` also happens before parsing, since adding ``entries`` doubles the row size.
    """
    deduplicated = responses.dropDuplicates(RESPONSE_KEY)
    return with_validation_result(
        deduplicated.hint("rebalance", *rebalance_columns)
        if rebalance_columns
        else deduplicated
    )


def with_validation_result(responses: DataFrame) -> DataFrame:
    """Add validation result columns to each response, plus the parsed ``entries`` if it is accepted.

    ``reason`` is null for an accepted response, otherwise ``bad_request``, ``not_json``, ``notice`` or ``bad_shape``.
    ``outcome`` is ``loaded``, ``throttled``, ``quota`` or ``hard``; only ``hard`` needs attention. ``notice_key`` and
    ``message`` are populated for vendor notices.
    """
    validated = evaluate_once(
        evaluate_once(responses, document=try_parse_json_variant("payload")),
        reason=_REJECTION_REASON,
    )
    return validated.selectExpr(
        "*", f"if(reason = 'notice', {_first_notice()}, NULL) AS notice"
    ).selectExpr(
        *responses.columns,
        "reason IS NULL AS accepted",
        "reason",
        f"{_OUTCOME} AS outcome",
        "notice.key AS notice_key",
        "notice.message AS message",
        f"if(reason IS NULL, {ENTRIES}, array()) AS entries",
    )


def select_accepted_documents(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Select accepted responses with the ``symbol`` and ``source_s3_key`` used by the archive and the raw tables."""
    symbol = f"if({IS_MACRO}, '{NO_SYMBOL}', symbol)"
    return validated.filter("accepted").selectExpr(
        f"concat('endpoint=', endpoint, '/symbol=', {symbol}, '/dt=', run_date, '/response.json') AS source_s3_key",
        "endpoint",
        f"{symbol} AS symbol",
        "run_date",
        "response_id",
        "fetched_at",
        "entries",
        "payload",
        *extra_columns,
    )
