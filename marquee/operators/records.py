"""Operators over heterogeneous records held as ``map<string, variant>``.

Records keep their own keys, exact in case and spacing, so ``Release date`` and
``Release Date`` stay apart and a key holding JSON ``null`` is still present. Keeping
one map column (rather than hundreds of sparse columns) keeps plans narrow and
whole-stage code generation on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident, string, string_array

RECORD_TYPE = "map<string,variant>"


def last_of_each_key_sql(record: str) -> str:
    """SQL text of a record in which a repeated key keeps its last value, as JSON readers do."""
    last = "filter(map_entries(r), (e, i) -> NOT exists(slice(map_keys(r), i + 2, size(r)), k -> k = e.key))"
    once = f"CASE WHEN size(array_distinct(map_keys(r))) < size(r) THEN map_from_entries({last}) ELSE r END"
    return f"transform(array({record}), r -> {once})[0]"


def parse_records(df: DataFrame, body: str = "body", out: str = "record") -> DataFrame:
    """Parse a JSON-object text column into a ``map<string, variant>`` column; a repeated key keeps its last value."""
    return df.withColumn(out, F.expr(last_of_each_key_sql(f"from_json({ident(body)}, '{RECORD_TYPE}')")))


def has_key_sql(record: str, key: str) -> str:
    return f"map_contains_key({record}, {string(key)})"


def filter_key_presence(
    df: DataFrame,
    keys: str,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records holding at least one of ``any_of``, all of ``all_of`` and none of ``none_of``.

    ``keys`` is SQL text of the record's key array (``map_keys(record)``, or
    ``json_object_keys(body)`` to test the raw text without parsing values). Presence
    is by key only: a key whose value is JSON null counts as present. All tests fold
    into one bitmask over the keys, so the key array is computed once per record even
    after Catalyst pushes the filter down to the scan.
    """
    bits: dict[str, int] = {}
    groups = [list(any_of)] if any_of else []
    groups += [[k] for k in all_of]
    for i, group in enumerate(groups):
        for k in group:
            bits[k] = bits.get(k, 0) | (1 << i)
    banned_bit = 1 << len(groups)
    for k in none_of:
        bits[k] = bits.get(k, 0) | banned_bit
    if not bits:
        return df
    cases = " ".join(f"WHEN k = {string(key)} THEN {b}" for key, b in bits.items())
    mask = f"aggregate({keys}, 0, (acc, k) -> acc | CASE {cases} ELSE 0 END)"
    wanted = (1 << len(groups)) - 1
    return df.filter(F.expr(f"({mask}) & {wanted | banned_bit} = {wanted}"))


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], record: str = "record", out: str = "alt_titles") -> DataFrame:
    """Move ``keys`` out of each record into a map column ``out``, NULL when none is present."""
    keyset = string_array(keys)
    rec = ident(record)
    folded = f"map_filter({rec}, (k, v) -> array_contains({keyset}, k))"
    rest = f"map_filter({rec}, (k, v) -> NOT array_contains({keyset}, k))"
    cols = [f"{rest} AS {rec}" if c == record else ident(c) for c in df.columns if c != out]
    return df.selectExpr(*cols, f"CASE WHEN size({folded}) > 0 THEN {folded} END AS {ident(out)}")


def merge_synonym_keys(
    df: DataFrame,
    precedence: Sequence[tuple[str, Sequence[str]]],
    record: str = "record",
    extra: Sequence[tuple[str, str]] = (),
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Merge synonymous keys onto canonical ones.

    ``precedence`` lists ``(target, sources)`` with sources highest first. A target
    takes the value of its first present source, even a JSON null, else keeps its own;
    the sources disappear. ``extra`` adds ``(key, SQL text of a variant)`` entries where
    the value is not NULL (used to put folded alternate titles back as one object). With ``only``, other keys are dropped
    on the way.
    """
    rec = ident(record)
    replaced = {t for t, _ in precedence} | {s for _, sources in precedence for s in sources} | {k for k, _ in extra}
    base = f"map_filter({rec}, (k, v) -> NOT array_contains({string_array(sorted(replaced))}, k))"
    if only is not None:
        base = f"map_filter({rec}, (k, v) -> array_contains({string_array(sorted(set(only) - replaced))}, k))"
    entries = []
    for target, sources in precedence:
        chain = [*sources, target]
        present = " OR ".join(has_key_sql(rec, k) for k in chain)
        value = "CASE " + " ".join(f"WHEN {has_key_sql(rec, k)} THEN {rec}[{string(k)}]" for k in chain) + " END"
        entries.append(f"CASE WHEN {present} THEN named_struct('key', {string(target)}, 'value', {value}) END")
    for key, value in extra:
        entries.append(f"CASE WHEN ({value}) IS NOT NULL THEN named_struct('key', {string(key)}, 'value', {value}) END")
    merged = f"map_from_entries(filter(array({', '.join(entries)}), e -> e IS NOT NULL))"
    return df.selectExpr(*[f"map_concat({base}, {merged}) AS {rec}" if c == record else ident(c) for c in df.columns])


def explode_records(df: DataFrame, record: str = "record", key: str = "key_name", value: str = "value") -> DataFrame:
    """One row per record and key present in it."""
    others = [c for c in df.columns if c != record]
    return df.select(*others, F.explode(F.col(record)).alias(key, value))


def key_counts(df: DataFrame, record: str = "record") -> DataFrame:
    """Every key of any record: records holding it and those whose value is not JSON null."""
    return (
        df.selectExpr(f"explode({ident(record)}) AS (key_name, v)")
        .selectExpr("key_name", "NOT is_variant_null(v) AS non_null")
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("non_null")).alias("non_null"))
    )


def records_to_table(df: DataFrame, record: str = "record", keys: Sequence[str] | None = None, max_keys: int = 10_000) -> DataFrame:
    """One column per key seen in any record (values as compact JSON text), absent or null keys NULL.

    The key list is found with one distributed ``distinct`` unless given; it is as
    large as the schema, not the data; more than ``max_keys`` are an error. Keys that differ only by case get a ``__2``,
    ``__3`` suffix so that column names stay unambiguous.
    """
    rec = ident(record)
    if keys is None:
        found = df.selectExpr(f"explode(map_keys({rec})) AS k").distinct().limit(max_keys + 1).collect()
        if len(found) > max_keys:
            raise ValueError(f"records hold more than {max_keys} distinct keys; too many to become columns")
        keys = sorted(r[0] for r in found)
    seen: dict[str, int] = {}
    cols = []
    for k in keys:
        n = seen.get(k.lower(), 0) + 1
        seen[k.lower()] = n
        name = k if n == 1 else f"{k}__{n}"
        v = f"{rec}[{string(k)}]"
        cols.append(f"CASE WHEN {v} IS NOT NULL AND NOT is_variant_null({v}) THEN to_json({v}) END AS {ident(name)}")
    return df.selectExpr(*[ident(c) for c in df.columns if c != record], *cols)
