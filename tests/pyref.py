"""Plain-Python statements of the parsing rules, used as brute-force references."""

import json


def parse(text, sort_key="lastUpdateTime", extract_key="appName", descending=True):
    """(status, tokens) of one raw list, by json.loads and a stable list.sort."""
    if text is None:
        return "null", None
    if text == "":
        return "blank", []
    try:
        value = json.loads(text)
    except ValueError:
        return "malformed", []
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return "not_list", []
    try:
        value.sort(key=lambda e: e.get(sort_key, 0), reverse=descending)
    except TypeError:
        return "unsortable", []
    tokens = [e[extract_key] for e in value if extract_key in e]
    return ("ok" if tokens else "empty"), tokens
