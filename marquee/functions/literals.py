"""Lists of dicts written as Python literals, such as ``[{'id': 18, 'name': 'Drama'}]``, read with Spark expressions.

Strings may stand in single or double quotes. Values are strings, numbers, ``None``, ``True`` or ``False``. Escapes are resolved as
Python does; named characters (``\\N{...}``) and halves of surrogate pairs make a text unreadable.
"""

from __future__ import annotations

from marquee.functions.sqltext import string

_HEX = "[0-9a-fA-F]"
_ESCAPE = rf"\\(?:x{_HEX}{{2}}|u(?![dD][89a-fA-F]){_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[^xuUN])"
_STRING = rf"""(?:'[^'\\\n]*+(?:{_ESCAPE}[^'\\\n]*+)*+'|"[^"\\\n]*+(?:{_ESCAPE}[^"\\\n]*+)*+")"""
_VALUE = rf"(?:{_STRING}|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|None|True|False)"
_PAIR = rf"({_STRING})\s*:\s*({_VALUE})"
_DICT = rf"\{{\s*+(?:{_PAIR}\s*+(?:,\s*+{_PAIR}\s*+)*+,?+\s*+)?+\}}"
# A piece of a string: one escape, or a stretch without any.
_PIECE = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U{_HEX}{{8}}|[0-7]{{1,3}}|[\s\S])|[^\\]+"
_MARK = "\x01"  # stands for a dict while the rest of a list is checked


def _piece_sql(p: str) -> str:
    code = f"lpad(CASE WHEN {p} RLIKE {string(r'^\\[0-7]')} THEN conv(substr({p}, 2), 8, 16) ELSE substr({p}, 3) END, 8, '0')"
    return (
        f"CASE WHEN NOT startswith({p}, {string(chr(92))}) THEN {p} "
        f"WHEN {p} RLIKE {string(r'^\\([0-7]|[xuU].)')} THEN decode(unhex({code}), 'UTF-32') "
        f"WHEN {p} = {string(chr(92) + chr(10))} THEN '' "
        f"WHEN {p} RLIKE {string(r'^\\[abfnrtv]')} THEN translate(substr({p}, 2), 'abfnrtv', {string(chr(7) + chr(8) + chr(12) + chr(10) + chr(13) + chr(9) + chr(11))}) "
        f"WHEN {p} RLIKE {string(chr(94) + chr(92) * 2 + '[' + chr(92) * 2 + chr(39) + chr(34) + ']')} THEN substr({p}, 2) ELSE {p} END"
    )


def _value_sql(v: str) -> str:
    """Text of a value: a string without its quotes and with escapes resolved, NULL for ``None``, else as written."""
    inner = f"substr({v}, 2, length({v}) - 2)"
    decoded = f"array_join(transform(regexp_extract_all({inner}, {string(_PIECE)}, 0), p -> {_piece_sql('p')}), '')"
    quoted = f"substr({v}, 1, 1) IN ({string(chr(39))}, {string(chr(34))})"
    return f"CASE WHEN {v} = 'None' THEN NULL WHEN NOT ({quoted}) THEN {v} WHEN instr({v}, {string(chr(92))}) = 0 THEN {inner} ELSE {decoded} END"


def readable_sql(text: str, single: bool = False) -> str:
    """Whether ``text`` is a list of dicts or, with ``single``, one dict."""
    rest = f"regexp_replace(regexp_replace({text}, {string(_DICT)}, {string(_MARK)}), {string(r'\s+')}, '')"
    return f"({rest}) RLIKE {string(f'^{_MARK}$' if single else f'^\\[({_MARK}(,{_MARK})*,?)?\\]$')}"


def entries_sql(text: str) -> str:
    """The dicts in ``text``, in order, as written."""
    return f"regexp_extract_all({text}, {string(_DICT)}, 0)"


def entry_value_sql(entry: str, key: str) -> str:
    """Text of the value of ``key`` in a dict that ``entries_sql`` returned; NULL if it is ``None`` or absent. The last of repeated keys counts."""
    keys = f"regexp_extract_all({entry}, {string(_PAIR)}, 1)"
    values = f"regexp_extract_all({entry}, {string(_PAIR)}, 2)"
    named = f"filter(transform({keys}, (k, i) -> named_struct('k', substr(k, 2, length(k) - 2), 'i', i)), e -> e.k = {string(key)})"
    value = f"get({values}, element_at({named}, -1).i)"
    return f"transform(array(CASE WHEN size({named}) > 0 THEN {value} END), v -> {_value_sql('v')})[0]"
