"""Decode raw message records (event log and published arm log).

A record is ``(seq, key, value, ts)``; ``value`` is UTF-8 JSON text.  Rows that
share a ``seq`` are copies of one record landed twice, so every decoder yields
one row per distinct ``seq``.  Decoding happens before any shuffle, so only the
narrow decoded columns travel; copies are collapsed afterwards with a
map-side-combined aggregate on ``seq``.

Each decoder is a chain of projections: the first parses the text once into a
variant, the next ones read and type-check the fields of that variant.  The
decoded columns are then emitted through a one-element ``inline`` generator.
Filters on generated columns are not pushed below a generator, so a later
``where(status = 'ok')`` stays on top of the decoded rows; without that fence
the optimizer would substitute the parse into the filter once per reference
and evaluate the JSON parse many times per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.functions.jsonfields import as_integer, as_number, as_string, with_fields, with_object

OK = "ok"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"
BAD_ACTION = "bad_action"
BAD = "bad"


def decode_event_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record row (copies not yet collapsed).

    Output: ``seq, status, action, issue, arm_label`` plus the ``keep`` columns.
    ``status`` is ``ok``, ``bad_json`` (null, empty, malformed, not an object,
    trailing text, repeated names) or ``bad_field`` (a required field missing,
    null or not a string); the strings of non-ok rows are null.
    """
    extra = [c for c in keep if c != "value"]
    parsed = with_object(records.select("seq", "value", *extra))
    parsed = with_fields(parsed, "_obj", {"action": "_fa", "issue": "_fi", "armLabel": "_fl"})
    fields = parsed.select("seq", *keep, F.col("_obj").isNotNull().alias("_is_obj"),
                           as_string(F.col("_fa")).alias("_action"),
                           as_string(F.col("_fi")).alias("_issue"),
                           as_string(F.col("_fl")).alias("_label"))
    complete = (F.col("_action").isNotNull() & F.col("_issue").isNotNull()
                & F.col("_label").isNotNull())
    status = (F.when(~F.col("_is_obj"), F.lit(BAD_JSON))
              .when(complete, F.lit(OK))
              .otherwise(F.lit(BAD_FIELD)))
    good = complete
    decoded = fields.select(
        "seq", *keep, status.alias("status"),
        F.when(good, F.col("_action")).alias("action"),
        F.when(good, F.col("_issue")).alias("issue"),
        F.when(good, F.col("_label")).alias("arm_label"))
    return _fenced(decoded, ["seq", *keep], ["status", "action", "issue", "arm_label"])


def _fenced(df: DataFrame, passed: list[str], decoded: list[str]) -> DataFrame:
    """Re-emit ``decoded`` through a one-row generator (see the module notes)."""
    return df.select(*passed, F.inline(F.array(F.struct(*decoded)))).select(*passed[:1], *decoded,
                                                                            *passed[1:])


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapse rows that share ``seq`` (copies of one landed record)."""
    return df.dropDuplicates(["seq"])


def decode_events(records: DataFrame) -> DataFrame:
    """One row per distinct seq: ``seq, status, action, issue, arm_label``."""
    return one_per_seq(decode_event_records(records))


def decode_arm_records(changelog_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every published arm row: ``seq, status, issue, label, alpha, beta, score``.

    ``status`` is ``ok`` when the value is one JSON object whose issue and label
    are strings, alpha and beta integers within 64 bits (no fraction or
    exponent) and score any number; extra fields are ignored.  Otherwise ``bad``
    with null fields.  The arm always comes from the value, never from the key.
    """
    extra = [c for c in keep if c != "value"]
    parsed = with_object(changelog_records.select("seq", "value", *extra))
    parsed = with_fields(parsed, "_obj", {"issue": "_fi", "label": "_fl", "alpha": "_fa",
                                          "beta": "_fb", "score": "_fs"})
    fields = parsed.select("seq", *keep,
                           as_string(F.col("_fi")).alias("issue"),
                           as_string(F.col("_fl")).alias("label"),
                           as_integer(F.col("_fa")).alias("alpha"),
                           as_integer(F.col("_fb")).alias("beta"),
                           as_number(F.col("_fs")).alias("score"))
    good = F.coalesce(F.col("issue").isNotNull() & F.col("label").isNotNull()
                      & F.col("alpha").isNotNull() & F.col("beta").isNotNull()
                      & F.col("score").isNotNull(), F.lit(False))
    names = ["status", "issue", "label", "alpha", "beta", "score"]
    decoded = fields.select(
        "seq", *keep, F.when(good, F.lit(OK)).otherwise(F.lit(BAD)).alias("status"),
        *[F.when(good, F.col(c)).alias(c) for c in names[1:]])
    return _fenced(decoded, ["seq", *keep], names)


def decode_arms(changelog_records: DataFrame) -> DataFrame:
    """One row per distinct seq of the published arm log (see :func:`decode_arm_records`)."""
    return one_per_seq(decode_arm_records(changelog_records))
