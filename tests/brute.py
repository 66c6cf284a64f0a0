"""Plain-Python versions of the parsing rules, used to check the Spark jobs."""

import re

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split_fields(line):
    """Split at '|'; only a field in quotes from end to end loses them and may hold '|'."""
    fields, at = [], 0
    while at <= len(line):
        close = line.find('"', at + 1) if line.startswith('"', at) else -1
        if close != -1 and line[close + 1 : close + 2] in ("", "|"):
            fields.append(line[at + 1 : close])
            at = close + 2
        else:
            end = line.find("|", at) if "|" in line[at:] else len(line)
            fields.append(line[at:end])
            at = end + 1
    return fields


def typed(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        if not INT_TEXT.fullmatch(text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if kind == "double":
        return float(text) if DECIMAL_TEXT.fullmatch(text) else None
    return text


def body_lines(rows, prefix):
    for path, line_no, line in rows:
        if path.startswith(prefix) and line_no != 1 and line.strip() != "":
            yield path, line_no, line
