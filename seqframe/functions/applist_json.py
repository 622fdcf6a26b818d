"""Parse raw JSON app lists into time-ordered app-name tokens.

A raw list is a JSON array of objects such as
``{"appName": ..., "lastUpdateTime": ..., ...}``. Parsing follows the rules
of a plain Python ``json.loads`` followed by a stable ``list.sort`` on the
sort key, so results agree with lists prepared by Python tooling:

* SQL NULL stays NULL; empty text gives ``[]``.
* Invalid JSON gives ``[]``; this includes single quotes, truncation and any
  text after the closing bracket. Valid JSON that is not an array of objects
  also gives ``[]``.
* Elements are sorted stably on the sort key (equal keys keep their input
  order in both directions). A missing key counts as 0, booleans count as
  1 and 0, numbers compare numerically, and strings by code point when every
  key is a string. Two or more elements whose keys mix strings and numbers,
  or include a JSON null or a nested value, cannot be ordered: the row gives
  ``[]``. A single element is never compared.
* Tokens are the extract-key values of the elements that have that key, in
  sorted order; a JSON null value gives a NULL token. A key repeated inside an
  object keeps its last value. Names are kept exactly after JSON unescaping.

Lists go to Python in Arrow batches: its JSON parser takes a small part of the
time that variant values and higher-order functions need for the same lists.
The ``status`` column records why a row gave no tokens.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe import config
from seqframe.session import configure

# Parse outcomes, in the order they are checked.
STATUSES = ("null", "blank", "malformed", "not_list", "unsortable", "empty", "ok")
UNUSABLE = ("malformed", "not_list", "unsortable")


def _name(value) -> str | None:
    """A name as text; values of other types are written as JSON."""
    if value is None:
        return None
    if not isinstance(value, str):
        value = int(value) if isinstance(value, float) and value.is_integer() else value
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    # Half of a surrogate pair is no character and can't be stored.
    return value if value.isascii() else value.encode("utf-8", "replace").decode("utf-8")


def _parse(raw: bytes | None, sort_key: str, extract_key: str, descending: bool) -> tuple[str, list | None]:
    """Status and tokens of one raw list."""
    if raw is None:
        return "null", None
    if not raw:
        return "blank", []
    try:
        apps = json.loads(raw.decode("utf-8", "replace"))
    except (ValueError, RecursionError):
        return "malformed", []
    if not isinstance(apps, list) or not all(isinstance(app, dict) for app in apps):
        return "not_list", []
    if len(apps) > 1:
        kinds = {type(app.get(sort_key, 0)) for app in apps}
        if kinds != {str} and not kinds <= {int, float, bool}:
            return "unsortable", []
        apps.sort(key=lambda app: app.get(sort_key, 0), reverse=descending)
    tokens = [_name(app[extract_key]) for app in apps if extract_key in app]
    return ("ok" if tokens else "empty"), tokens


def parse_app_lists(df: DataFrame, input_col: str = config.INPUT_COL,
                    tokens_col: str = "tokens", status_col: str | None = "parse_status",
                    sort_key: str = config.SORT_KEY, extract_key: str = config.EXTRACT_KEY,
                    descending: bool = True) -> DataFrame:
    """Add the parsed token list (and optionally the parse status) to ``df``.

    The raw column is kept; callers drop or replace it as they need.
    """
    configure(df.sparkSession)

    def parse(lists: pa.Array) -> pa.Array:
        found = [_parse(raw.as_py(), sort_key, extract_key, descending) for raw in lists]
        return pa.StructArray.from_arrays(
            [pa.array([status for status, _ in found], pa.string()),
             pa.array([tokens for _, tokens in found], pa.list_(pa.string()))], ["status", "tokens"])

    udf = F.arrow_udf(parse, "status string, tokens array<string>")
    out = df.withColumn("__sf_parsed", udf(F.col(f"`{input_col}`").cast("binary")))
    if status_col:
        out = out.withColumn(status_col, F.col("__sf_parsed.status"))
    return out.withColumn(tokens_col, F.col("__sf_parsed.tokens")).drop("__sf_parsed")
