"""Landed feed pages: parsing, page status, run cut-off and item rows.

Each fetched page is one row of ``feed_pages`` holding the response text.
Numbers are put in quotes first, so that they keep the text they were written
in.  Pages are then parsed with Spark's VARIANT type, which tells objects, lists
and booleans from text, so the page rules can be applied exactly:

* a page is *failed* (no rows) when the text is not JSON, ``response.body``
  is not an object, an item is not an object, or a field cannot take its
  value: an object or array in a text field, or non-numeric text, a boolean,
  an object or an array in a number field;
* ``body.items`` with key ``item``: an array gives its elements, an object
  one item, anything else none; without that key an array gives its
  elements, an object one item (``{}`` is one all-null row), anything else
  none;
* text fields keep JSON strings exactly and take numbers and booleans as
  their JSON text; number fields take numbers or numeric text, and whole
  number fields drop what follows the point; absent keys and JSON null give
  null; unknown keys are ignored, and of a repeated key the last value counts.

A run is one paging loop; only its usable prefix counts (see
:func:`usable_pages`).
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.jsontext import accept_repeated_keys, as_number, parse_json
from carepulse.session import materialize

DIRECTORY = "directory"
BEDS = "beds"
DETAIL = "detail"
FULL = "full"
NEARBY = "nearby"

PAGE_SIZE = {DIRECTORY: 1000, BEDS: 500}
STOP_ON_SHORT = {DIRECTORY: False, BEDS: True}

ITEM_TEXT_FIELDS = {
    DIRECTORY: schemas.DIRECTORY_TEXT_FIELDS + ["rnum"],
    BEDS: schemas.BED_TEXT_FIELDS,
    DETAIL: schemas.DETAIL_FIELDS,
    FULL: schemas.FULL_TEXT_FIELDS,
    NEARBY: schemas.NEARBY_TEXT_FIELDS,
}
ITEM_DOUBLE_FIELDS = {DIRECTORY: schemas.DIRECTORY_NUMBER_FIELDS, BEDS: [], DETAIL: [],
                      FULL: schemas.DIRECTORY_NUMBER_FIELDS, NEARBY: ["distance"]}
ITEM_INT_FIELDS = {DIRECTORY: [], BEDS: schemas.BED_COUNTERS, DETAIL: [], FULL: [], NEARBY: []}

_ENVELOPE_TEXT = ["$.response.header.resultCode", "$.response.header.resultMsg"]
_BODY_INTS = ["$.numOfRows", "$.pageNo", "$.totalCount"]

def _type_of(v: Column, path: str) -> Column:
    """Variant type name at ``path`` (OBJECT<..>, ARRAY<..>, STRING, ...); null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_object(v: Column) -> Column:
    """Object test that touches only the top level (cheap for small values)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _first_element(v: Column) -> Column:
    """Element 0 when ``v`` is a non-empty array, else SQL NULL (O(1))."""
    return F.variant_get(v, "$[0]", "variant")


def _bad_text(v: Column, path: str) -> Column:
    t = _type_of(v, path)
    return F.coalesce(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False))


def _bad_number(v: Column, path: str, to: str) -> Column:
    t = _type_of(v, path)
    text = F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    return ~F.coalesce(t.isNull() | (t == "VOID") | as_number(text, to).isNotNull(), F.lit(False))


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _flat_field_type(schema: Column, field: str) -> Column:
    """Type name of a top-level field in a flat item's type string ('' if absent)."""
    return F.regexp_extract(schema, f"(?:<|, ){field}: ([A-Z]+)", 1)


def _item_bad(entry: Column, kind: str) -> Column:
    """True when an item is not an object or one of its fields cannot be read.

    ``entry`` is a struct of the item variant ``v`` and its type string
    ``s`` (computed once per item).  Items are almost always flat objects;
    their number fields are checked against the type string alone.  An item
    holding any nested value takes the slower per-field path.
    """
    item, schema = entry.getField("v"), entry.getField("s")
    is_object = F.coalesce(schema.startswith("OBJECT"), F.lit(False))
    nested = F.coalesce(schema.rlike("^OBJECT<.*<"), F.lit(False))
    slow = _any([_bad_text(item, f"$.{f}") for f in ITEM_TEXT_FIELDS[kind]]
                + [_bad_number(item, f"$.{f}", "double") for f in ITEM_DOUBLE_FIELDS[kind]]
                + [_bad_number(item, f"$.{f}", "int") for f in ITEM_INT_FIELDS[kind]])
    fast = []
    for fields, to in ((ITEM_DOUBLE_FIELDS[kind], "double"), (ITEM_INT_FIELDS[kind], "int")):
        for f in fields:
            t = _flat_field_type(schema, f)
            fast.append((t == "BOOLEAN")
                        | ((t == "STRING") & as_number(_text(item, f), to).isNull()))
    return (~is_object) | F.when(nested, slow).otherwise(_any(fast))


def parse_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Page-level parse: adds ``failed``, ``n_items``, ``result_code``,
    ``total_count`` and the item variants ``_items`` (empty when failed).

    The JSON text is parsed once per page, and type tests on the (possibly
    large) items value only look at its top level.
    """
    def elements(x: Column) -> Column:
        return (F.when(_first_element(x).isNotNull(), F.try_variant_get(x, "$", "array<variant>"))
                .when(_is_object(x), F.array(x))
                .otherwise(F.array().cast("array<variant>")))

    accept_repeated_keys(pages.sparkSession)
    staged = (pages
              .withColumn("_v", parse_json("raw"))
              .withColumn("_body", F.variant_get("_v", "$.response.body", "variant"))
              .withColumn("_iv", F.variant_get("_body", "$.items", "variant"))
              .withColumn("_it", F.variant_get("_iv", "$.item", "variant")))
    staged = staged.withColumn(
        "_items", F.when(F.col("_it").isNotNull(), elements(F.col("_it")))
        .otherwise(elements(F.col("_iv"))))
    v, body = F.col("_v"), F.col("_body")
    envelope_bad = _any([_bad_text(v, p) for p in _ENVELOPE_TEXT]
                        + [_bad_number(body, p, "int") for p in _BODY_INTS])
    typed = F.transform("_items", lambda e: F.struct(e.alias("v"), F.schema_of_variant(e).alias("s")))
    failed = (v.isNull() | ~_is_object(body) | envelope_bad
              | F.exists(typed, lambda e: _item_bad(e, kind)))
    return (staged
            .withColumn("failed", F.coalesce(failed, F.lit(True)))
            .withColumn("_items", F.when(F.col("failed"), F.array().cast("array<variant>"))
                        .otherwise(F.col("_items")))
            .withColumn("n_items", F.size("_items"))
            .withColumn("result_code", F.when(~F.col("failed"), F.try_variant_get(
                "_v", "$.response.header.resultCode", "string")))
            .withColumn("total_count", F.when(~F.col("failed"), as_number(_text(F.col("_body"), "totalCount"), "int")))
            .drop("_body", "_iv", "_it", "_v"))


def page_status(pages: DataFrame, kind: str, spread: bool = False) -> DataFrame:
    """One row per page of ``kind`` with failed/empty flags, item count and typed ``_items``.

    A landed file is often one row group, which a single task would parse;
    parsing costs far more than dealing the page texts out by id once.  Pages
    that are ``spread`` over many tasks already are parsed where they are.
    """
    pages = pages.filter(F.col("feed") == kind)
    parsed = parse_pages(pages if spread else pages.repartition("page_id"), kind)
    typed = F.transform("_items", lambda item: F.struct(*_fields(item, kind)))
    return (parsed.withColumn("empty", ~F.col("failed") & (F.col("n_items") == 0))
            .withColumn("_items", typed).drop("raw"))


def run_bounds(status: DataFrame, kind: str) -> DataFrame:
    """Per run: start time, first stopping page and (beds) first short page.

    A small aggregate per run; joined back to the pages it decides which
    pages are usable without sorting a whole run in one task.
    """
    stop = F.when(F.col("failed") | F.col("empty"), F.col("page_no"))
    aggs = [F.min("fetched_at").alias("run_start"), F.min(stop).alias("stop_page")]
    if STOP_ON_SHORT[kind]:
        short = F.when(~F.col("failed") & (F.col("n_items") < PAGE_SIZE[kind]), F.col("page_no"))
        aggs.append(F.min(short).alias("short_page"))
    else:
        aggs.append(F.lit(None).cast("int").alias("short_page"))
    return status.groupBy("run_id").agg(*aggs)


def usable_status(status: DataFrame, kind: str) -> DataFrame:
    """Page status with ``run_start`` and the ``usable`` flag.

    A page is usable when no failed or empty page of its run has a page
    number at or below its own and, for beds, no earlier page of the run
    holds fewer items than a full page.  The page status is stored first, so
    the run bounds and everything after them read parsed pages.
    """
    return with_usable(materialize(status, "pages"), kind)


def with_usable(status: DataFrame, kind: str) -> DataFrame:
    """:func:`usable_status` of page status that is stored already."""
    bounds = run_bounds(status, kind)
    usable = ((F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")))
              & (F.col("short_page").isNull() | (F.col("page_no") <= F.col("short_page"))))
    return status.join(bounds, "run_id", "inner").withColumn("usable", usable)


def usable_pages(pages: DataFrame, kind: str) -> DataFrame:
    return usable_status(page_status(pages, kind), kind).filter("usable")


def _text(item: Column, f: str) -> Column:
    return F.try_variant_get(item, f"$.{f}", "string")


def _fields(item: Column, kind: str) -> list[Column]:
    """The typed fields of an item variant."""
    return ([_text(item, f).alias(f) for f in ITEM_TEXT_FIELDS[kind]]
            + [as_number(_text(item, f), "double").alias(f) for f in ITEM_DOUBLE_FIELDS[kind]]
            + [as_number(_text(item, f), "int").alias(f) for f in ITEM_INT_FIELDS[kind]])


def explode_items(status: DataFrame) -> DataFrame:
    """Item rows (``pos`` 1-based) of parsed pages.

    For the inner form of ``posexplode`` Spark adds a filter on the item list
    below it, which parses every page again; the outer form has none.
    """
    rows = status.select("*", F.posexplode_outer("_items").alias("_pos", "_item")).filter("_pos IS NOT NULL")
    keep = [c for c in status.columns if not c.startswith("_")]
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "_item.*")


DIRECTORY_ITEM_COLUMNS = (["page_id", "run_id", "qd", "page_no", "pos", "result_code", "total_count"]
                          + schemas.DIRECTORY_TEXT_FIELDS + schemas.DIRECTORY_NUMBER_FIELDS
                          + ["rnum"])


def feed_items(pages: DataFrame, kind: str = DIRECTORY) -> DataFrame:
    """Every item of every non-failed page of ``kind`` (no run cut-off)."""
    items = explode_items(page_status(pages, kind))
    if kind == DIRECTORY:
        return items.select(*DIRECTORY_ITEM_COLUMNS)
    return items
