"""Comparing JSON documents value by value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL = "struct<path: string, position: int, field: string, value: variant>"


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def _sort_key(value: Column) -> Column:
    """Orders numbers by size and texts by code point, nulls last."""
    number = F.when(~_is(value, "STRING"), F.try_variant_get(value, "$", "decimal(38,10)"))
    text = F.when(_is(value, "STRING"), value.cast("string"))
    return F.struct((number.isNull() & text.isNull()).alias("missing"), number.alias("number"), text.alias("text"))


def _in_order(value: Column, keys: list[str]) -> Column:
    """The elements of an array, ordered by their ``keys`` and then by all that is in them."""
    # Variants can't be compared, but their text, whose keys are in order, can.
    keyed = lambda e: F.struct(
        *(_sort_key(F.try_variant_get(e, f"$.{key}", "variant")).alias(f"key_{n}") for n, key in enumerate(keys)), F.to_json(e).alias("json")
    )
    return F.transform(F.array_sort(F.transform(value.cast("array<variant>"), keyed)), lambda e: F.parse_json(e["json"]))


def document_cells(docs: DataFrame, id_col: str, json_col: str, array_keys: Mapping[str, list[str]], levels: int = 3) -> DataFrame:
    """One row per text, number, boolean or null of each JSON document: id, path, position, field, value.

    ``field`` is the value's key, and ``path`` joins the keys of the objects
    and arrays around it with dots; it is empty at the top.  ``position``
    numbers the elements of the innermost array from 1, and is 0 outside
    arrays.  Elements are numbered in the order of the keys that
    ``array_keys`` names for the array, whatever their order in the document,
    so documents that say the same give the same rows.  ``value`` is text,
    numbers without zeros at the end of a fraction.  An element that is no
    object has an empty field.

    Every level of objects and arrays is opened in place, without a shuffle;
    what lies deeper than ``levels`` stays JSON text.  An empty array or
    object gives no rows, and neither does a null document.
    """

    def fields(path: Column, position: Column, value: Column) -> Column:
        """The cells of an object, or the value itself as the cell of an array."""
        entries = F.map_entries(F.when(_is(value, "OBJECT"), value).cast("map<string, variant>"))
        opened = F.transform(entries, lambda e: F.struct(path, position, e["key"], e["value"]).cast(_CELL))
        return F.coalesce(opened, F.array(F.struct(path, position, F.lit(""), value).cast(_CELL)))

    cell = F.col("cell")
    field, value = cell["field"], cell["value"]
    path = F.concat_ws(".", F.when(cell["path"] != "", cell["path"]), field)
    elements = _in_order(value, [])
    for name, keys in array_keys.items():
        elements = F.when(field == name, _in_order(value, keys)).otherwise(elements)
    in_array = F.flatten(F.transform(elements, lambda e, i: fields(path, i + 1, e)))
    inside = F.when(_is(value, "OBJECT"), fields(path, cell["position"], value)).when(_is(value, "ARRAY"), in_array).otherwise(F.array(cell))

    cells = docs.select(id_col, F.explode(fields(F.lit(""), F.lit(0), F.parse_json(json_col))).alias("cell")).where(F.col(json_col).isNotNull())
    for _ in range(levels - 1):
        cells = cells.select(id_col, F.explode(inside).alias("cell"))
    text = F.when(_is(value, "OBJECT") | _is(value, "ARRAY"), F.to_json(value)).otherwise(value.cast("string"))
    number = F.regexp_replace(F.try_variant_get(value, "$", "decimal(38,18)").cast("string"), r"\.?0+$", "")
    # Only numbers with an exponent are read as floating-point ones.
    return cells.select(id_col, "cell.path", "cell.position", "cell.field", F.when(_is(value, "DOUBLE"), number).otherwise(text).alias("value"))
