"""Run parameters: JSON configuration fields and layered parameter maps.

All work stays inside the row with higher-order functions; nothing is
exploded or shuffled to merge a run's layers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dagledger.functions.jsontext import only_value, with_end_mark

CONF_AS_TEXT = "map<string,string>"


def conf_entries(conf: Column) -> Column:
    """A run's configuration as ``array<struct<key, value>>`` in document order.

    NULL unless the text is a JSON object. String values are taken as is;
    other JSON values as their compact JSON text; JSON null stays NULL. A key
    given twice appears twice, so later entries can win; the session must allow
    that (:func:`dagledger.functions.payloads.allow_last_key_wins`).
    """
    parsed = F.from_json(conf, CONF_AS_TEXT, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    is_object = F.schema_of_variant(only_value(with_end_mark(conf))).startswith("OBJECT")
    return F.when(is_object, F.map_entries(parsed))


def last_value(entries: Column, key: str) -> Column:
    """Value of the last entry with ``key``; NULL when absent."""
    same = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.when(F.size(same) > 0, F.element_at(same, -1)["value"])


def overlay(*layers: Column) -> Column:
    """Merge ``array<struct<key, value>>`` layers into one map, later entries winning.

    An empty string or NULL counts as unset and never overrides; a key whose
    only values are unset is left out.
    """
    everything = F.concat(*[F.coalesce(layer, F.array().cast("array<struct<key:string,value:string>>")) for layer in layers])
    set_values = F.filter(everything, lambda e: e["value"].isNotNull() & (e["value"] != F.lit("")))
    keys = F.array_distinct(F.transform(set_values, lambda e: e["key"]))
    values = F.transform(
        keys, lambda k: F.element_at(F.filter(set_values, lambda e: e["key"] == k), -1)["value"]
    )
    return F.map_from_arrays(keys, values)
